"""List, read and write directory trees of documents on the executors.

Spark's built-in file sources hold the full listing on the driver and skip empty files, but an
empty file is a valid document. Here the listing is itself a DataFrame (see ``listing``), and files
are distributed across tasks regardless of directory. Large files are also split by byte range
when their content does not need to be in a single row.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.errors import InputError
from termtally.functions.paths import file_status, strip_prefix
from termtally.operators.joins import join_classes
from termtally.operators.reuse import create_literal_table, materialize
from termtally.sources import storage
from termtally.sources.listing import map_concurrently, list_folders, fill_file_metadata
from termtally.sources.stores import Store, create_store

# Serialize these functions with the task closure, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEB_HDFS_SETTING = "spark.termtally.webHdfsAddress"
BYTES_PER_BATCH = 16 << 20
BYTES_PER_PIECE = 8 << 20
BYTES_PER_TASK = 128 << 20
MAX_VALUE_BYTES = (2 << 30) - 2 * BYTES_PER_BATCH
OPEN_COST_BYTES = 4 << 10
PROBE_BYTES = 4 << 10
LINE_BREAK = re.compile(rb"\r\n|\r|\n")


def _find_line_start(file: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, up to ``limit``."""
    while 0 < position < limit:
        # Read one extra byte so that a CRLF on the buffer boundary matches as one line break.
        line_break = LINE_BREAK.search(file.read_at(PROBE_BYTES + 1, position - 1))
        if line_break and line_break.start() < PROBE_BYTES:
            return position - 1 + line_break.end()
        position += PROBE_BYTES
    return min(position, limit)


def read_lines_in_range(file: pa.NativeFile, start: int, end: int | None) -> bytes:
    """Read the complete lines that start in a byte range. If ``end`` is None, read to EOF.

    Across adjacent ranges, each line is read exactly once, wherever the boundary falls.
    """
    size = file.size()
    end = size if end is None else min(end, size)
    offset = _find_line_start(file, start, end)
    return (
        file.read_at(_find_line_start(file, end, size) - offset, offset)
        if offset < end
        else b""
    )


def _read_task(
    store: Store, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = store.connect()

    def read_split(split: dict) -> bytes:
        with fs.open_input_file(f"{root}/{split['file_path']}") as file:
            return read_lines_in_range(file, split["_start"], split["_end"])

    for batch in batches:
        splits = batch.select(["file_path", "n_bytes", "_start", "_end"]).to_pylist()
        start, n_bytes = 0, 0
        for end, split in enumerate(splits, 1):
            n_bytes += (split["_end"] or split["n_bytes"]) - split["_start"]
            if n_bytes >= BYTES_PER_BATCH or end == len(batch):
                contents = map_concurrently(read_split, splits[start:end])
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, n_bytes = end, 0


def _write_task(
    store: Store, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = store.connect()
    temp_name = f".draft-{uuid.uuid4().hex}"
    created_dirs = set()
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"].to_pylist()
        ):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} does not name a file inside the tree")
            parent_dir = posixpath.dirname(f"{root}/{path}")
            if parent_dir not in created_dirs:
                fs.create_dir(parent_dir)
                created_dirs.add(parent_dir)
            # Write to a temp file and rename it, so failed or retried tasks leave no partial output.
            with fs.open_output_stream(
                f"{parent_dir}/{temp_name}", compression=None
            ) as file:
                file.write(content or b"")
            fs.move(f"{parent_dir}/{temp_name}", f"{root}/{path}")
        yield pa.record_batch({"n_files": [len(batch)]})


@dataclass(frozen=True)
class Tree:
    """A directory tree. Any job that accepts a tree's location also accepts a ``Tree``.

    Attributes:
        store: the storage location of the tree.
        inventory: optional manifest of every relative ``file_path``, used instead of listing.
    """

    spark: SparkSession
    store: Store
    inventory: DataFrame | None = None

    def below(self, folder: str) -> "Tree":
        """Return the subtree rooted at ``folder``."""
        path, prefix = F.col("file_path"), f"{folder}/"
        filtered = self.inventory and self.inventory.filter(path.startswith(prefix))
        inventory = filtered and filtered.withColumn(
            "file_path", strip_prefix(path, prefix)
        )
        return Tree(self.spark, self.store.below(folder), inventory)

    def all_files(self) -> DataFrame:
        """Recursively list each file's path, size and mtime, including hidden and empty files."""
        if self.inventory:
            return self._measured(self.inventory)
        entries = level = materialize(list_folders(self.store, self._top()))
        while not level.filter("is_folder").isEmpty():
            level = materialize(list_folders(self.store, level.filter("is_folder")))
            entries = entries.unionByName(level)
        return self._measured(entries)

    def documents(self, depth: int, folders: DataFrame | None = None) -> DataFrame:
        """Like ``all_files``, for non-hidden files at ``depth``, optionally only in ``folders``."""

        def filter_visible(entries: DataFrame, level: int) -> DataFrame:
            return entries.filter(file_status(F.col("file_path"), level) == "document")

        if self.inventory:
            files = filter_visible(self.inventory, depth)
            if folders is not None:
                keyed = files.withColumn(
                    "folder", F.substring_index("file_path", "/", depth - 1)
                )
                matched = join_classes(
                    keyed, folders.toDF("folder"), ["folder"], "left_semi"
                )
                files = matched.drop("folder")
            return self._measured(files)
        if folders is None:
            folders = self._top()
            for level in range(1, depth):
                folders = filter_visible(
                    list_folders(self.store, folders).filter("is_folder"), level
                )
        entries = list_folders(self.store, filter_visible(folders, depth - 1))
        return self._measured(filter_visible(entries, depth))

    def read(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column with the exact bytes of each listed file."""
        splits = files.withColumns(
            {"_start": F.lit(0), "_end": F.lit(None).cast("bigint")}
        )
        return self._read(splits).drop("_start", "_end")

    def read_in_pieces(self, files: DataFrame) -> DataFrame:
        """Like ``read``, but return one row per file split to support files of any size.

        A split's ``content`` holds the complete lines that start in its byte range, which begins
        at ``offset``. Every file has a split at offset 0; an empty file has only that split.
        """
        last_byte = F.greatest(F.col("n_bytes") - 1, F.lit(0))
        start_offsets = F.explode(
            F.sequence(F.lit(0), last_byte, F.lit(BYTES_PER_PIECE))
        )
        end = F.col("_start") + BYTES_PER_PIECE
        splits = files.withColumn("_start", start_offsets)
        splits = splits.withColumn("_end", F.when(end <= last_byte, end))
        return self._read(splits).withColumnRenamed("_start", "offset").drop("_end")

    def _top(self) -> DataFrame:
        return create_literal_table(self.spark, [("",)], "file_path string")

    def _measured(self, entries: DataFrame) -> DataFrame:
        return materialize(
            fill_file_metadata(self.store, entries.filter("NOT is_folder"))
        )

    def _read(self, splits: DataFrame) -> DataFrame:
        """Read splits, hash-partitioning them to avoid skew from directory and file sizes."""
        size = F.coalesce("_end", "n_bytes") - F.col("_start")
        total_cost, max_size = splits.agg(
            F.sum(size + OPEN_COST_BYTES), F.max(size)
        ).first()
        if (max_size or 0) > MAX_VALUE_BYTES:
            raise InputError(
                f"a file of {max_size} bytes is too large for one row; read its lines"
            )
        n_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            (total_cost or 0) // BYTES_PER_TASK,
        )
        schema = splits.withColumn("content", F.lit(None).cast("binary")).schema
        repartitioned = splits.repartition(n_tasks, "file_path", "_start")
        with_content = repartitioned.mapInArrow(partial(_read_task, self.store), schema)
        return with_content.withColumn("content", F.col("content").cast("string"))


def open_tree(
    spark: SparkSession, root: str, inventory: DataFrame | None = None
) -> Tree:
    """Open the tree at ``root``. Passing an ``inventory`` skips all directory listing.

    An inventory is a table with a ``file_path`` column, such as an object store's bucket inventory
    report. Paths are relative to ``root`` or prefixed with it exactly as given here. Duplicate and
    null paths, directories, and files outside the root are ignored. If the table has no ``n_bytes``
    column, tasks look up the file sizes. The job fails if a listed file no longer exists.
    """
    if not storage.exists(spark, root):
        raise InputError(f"{root} does not exist")
    store = create_store(
        storage.absolute_uri(spark, root), spark.conf.get(WEB_HDFS_SETTING, None)
    )
    if inventory is None:
        return Tree(spark, store)
    if "file_path" not in inventory.columns:
        raise InputError(f"an inventory needs file_path, not {inventory.columns}")
    path = strip_prefix(F.col("file_path"), f"{root.rstrip('/')}/").alias("file_path")
    metadata_aggs = [
        F.max(name if name in inventory.columns else F.lit(None))
        .cast("bigint")
        .alias(name)
        for name in ("n_bytes", "modified")
    ]
    files = inventory.groupBy(path).agg(F.lit(False).alias("is_folder"), *metadata_aggs)
    return Tree(
        spark,
        store,
        files.filter(~F.col("file_path").rlike(r"(?:\A|/)(?:\.\.)?(?:/|\z)")),
    )


def write_tree(files: DataFrame, root: str) -> int:
    """Write ``content`` to ``file_path`` under a new root, and return the number of files."""
    spark = files.sparkSession
    storage.require_absent(spark, root)
    storage.make_folder(spark, root)
    task = partial(_write_task, open_tree(spark, root).store)
    file_counts = files.select("file_path", F.col("content").cast("binary")).mapInArrow(
        task, "n_files bigint"
    )
    return file_counts.agg(F.zeroifnull(F.sum("n_files"))).first()[0]
