"""List directories into a DataFrame without holding a full listing in any one process.

* Ordered stores are listed in rounds. Each task reads a bounded number of entries from its key
  range and splits the remainder into subranges for the next round. Even a skewed directory with
  a third of all files is spread across all tasks after a few rounds.
* A mounted directory cannot be listed in parallel. One task emits only the names, a page at a
  time, and all tasks then fetch the file metadata.
* Other stores are paginated by the Hadoop client, which is only available on the driver. Each page
  is appended directly to a table. For very large trees, an inventory is faster (see ``trees``).
"""

import os
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import chain, islice, takewhile
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termtally.operators.reuse import create_literal_table, materialize, observed
from termtally.sources import storage
from termtally.sources.stores import Entry, MountedStore, OrderedStore, Store

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY = pa.schema(
    [
        ("file_path", "string"),
        ("is_folder", "bool"),
        ("n_bytes", "int64"),
        ("modified", "int64"),
    ]
)
# A row with a non-null ``after`` represents the key range ``(after, until]`` of a directory.
ENTRY_OR_RANGE = pa.schema([*ENTRY, ("after", "string"), ("until", "string")])
ENTRIES_PER_PAGE = 10_000
CUT_POSITIONS = 3
CUTS_PER_POSITION = 32
OPEN_FILES = 16


def map_concurrently(func: Callable, items: Sequence) -> list:
    """Apply ``func`` to each item, preserving order. Uses threads as remote access is I/O-bound."""
    chunk_size = len(items) // OPEN_FILES + 1
    chunks = [
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    ]
    with ThreadPoolExecutor(OPEN_FILES) as pool:
        return list(
            chain.from_iterable(pool.map(lambda chunk: list(map(func, chunk)), chunks))
        )


def iter_entries(
    spark: SparkSession, store: Store, folder: str = ""
) -> Iterator[Entry]:
    """Lazily iterate over a directory's entries on the driver."""
    if isinstance(store, (MountedStore, OrderedStore)):
        return store.entries(folder)
    return (
        Entry(*fields)
        for fields in storage.iter_folder_entries(
            spark, unquote(store.below(folder).uri)
        )
    )


def list_folders(store: Store, folders: DataFrame) -> DataFrame:
    """List each directory in ``file_path``. Paths are relative; missing directories are skipped."""
    folders = folders.select("file_path")
    if isinstance(store, OrderedStore):
        return _list_by_key_ranges(store, folders)
    if isinstance(store, MountedStore):
        return _repartition_and_map(folders, partial(_list_task, store), ENTRY)
    return _list_with_hadoop(store, folders)


def fill_file_metadata(store: Store, files: DataFrame) -> DataFrame:
    """Populate ``n_bytes`` and ``modified`` for listed files, distributing the work by path."""
    return _repartition_and_map(files, partial(_stat_task, store), ENTRY).drop(
        "is_folder"
    )


def _repartition_and_map(
    rows: DataFrame, map_func: Callable, schema: pa.Schema
) -> DataFrame:
    repartitioned = rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *rows.columns
    )
    return repartitioned.mapInArrow(map_func, from_arrow_schema(schema))


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema = ENTRY
) -> Iterator[pa.RecordBatch]:
    while page := list(islice(rows, ENTRIES_PER_PAGE)):
        yield pa.record_batch(list(map(list, zip(*page))), schema)


def _entry_to_row(folder: str, entry: Entry) -> tuple:
    return posixpath.join(folder, entry.name), *entry[1:]


def _list_task(
    store: MountedStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch["file_path"].to_pylist())
    return _to_record_batches(
        _entry_to_row(folder, entry)
        for folder in folders
        for entry in store.entries(folder)
    )


def _stat_task(
    store: Store, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = store.connect()

    def stat_file(path: str) -> tuple:
        info = fs.get_file_info(f"{root}/{path}")
        if info.type == arrow_fs.FileType.NotFound:
            raise FileNotFoundError(info.path)
        return path, not info.is_file, info.size or 0, info.mtime_ns

    for batch in batches:
        if batch["n_bytes"].null_count:
            yield from _to_record_batches(
                iter(map_concurrently(stat_file, batch["file_path"].to_pylist()))
            )
        else:
            yield batch


def _list_with_hadoop(store: Store, folders: DataFrame) -> DataFrame:
    spark = folders.sparkSession
    schema = from_arrow_schema(ENTRY)
    folder_paths = (row.file_path for row in folders.toLocalIterator())
    rows = (
        _entry_to_row(path, entry)
        for path in folder_paths
        for entry in iter_entries(spark, store, path)
    )
    staging_path = storage.new_temp_path(spark, "listing")
    create_literal_table(spark, [], schema).write.parquet(staging_path)
    for batch in _to_record_batches(rows):
        batch_df = spark.createDataFrame(pa.Table.from_batches([batch]), schema)
        batch_df.coalesce(1).write.parquet(staging_path, mode="append")
    return spark.read.schema(schema).parquet(staging_path)


def _list_by_key_ranges(store: OrderedStore, folders: DataFrame) -> DataFrame:
    ranges = folders.selectExpr("file_path", "'' AS after", "string(NULL) AS until")
    entry_dfs = []
    while True:
        listing = _repartition_and_map(
            ranges, partial(_list_ranges_task, store), ENTRY_OR_RANGE
        )
        listing, metrics = observed(listing, materialize, n_ranges=F.count("after"))
        entry_dfs.append(listing.where("after IS NULL").select(*ENTRY.names))
        if not metrics["n_ranges"]:
            return reduce(DataFrame.union, entry_dfs)
        ranges = listing.where("after IS NOT NULL").select(*ranges.columns)


def _list_ranges_task(
    store: OrderedStore, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def list_range(file_path: str, after: str, until: str | None) -> Iterator[tuple]:
        def is_in_range(entry: Entry) -> bool:
            return until is None or store.key(entry) <= until

        page = list(
            islice(
                takewhile(is_in_range, store.entries(file_path, after)),
                ENTRIES_PER_PAGE,
            )
        )
        yield from ((*_entry_to_row(file_path, entry), None, None) for entry in page)
        if len(page) == ENTRIES_PER_PAGE:
            split_keys = estimate_split_keys(list(map(store.key, page)), until)
            for bounds in zip([store.key(page[-1]), *split_keys], [*split_keys, until]):
                yield file_path, True, None, None, *bounds

    ranges = (row for batch in batches for row in batch.to_pylist())
    return _to_record_batches(
        chain.from_iterable(list_range(**row) for row in ranges), ENTRY_OR_RANGE
    )


def estimate_split_keys(page_keys: Sequence[str], until: str | None) -> list[str]:
    """Return split keys between the page's last key and ``until``, an estimated page or more apart.

    Keys in a page share a prefix, so each change to that prefix likely skips another page.
    Candidate characters are those that vary after the prefix. A bad estimate costs one request.
    """
    last_key = page_keys[-1]
    prefix_len = len(os.path.commonprefix([page_keys[0], page_keys[-1]]))
    alphabet = sorted(
        {char for key in page_keys for char in key[prefix_len : prefix_len + 2]}
    )
    alphabet = alphabet[:: len(alphabet) // CUTS_PER_POSITION + 1]
    positions = range(max(0, prefix_len - CUT_POSITIONS), max(1, prefix_len))
    candidates = {
        last_key[:position] + char for position in positions for char in alphabet
    }
    return sorted(
        key for key in candidates if key > last_key and (until is None or key < until)
    )
