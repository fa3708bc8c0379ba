"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtally.llm.arrays import chunk_by_size, runs
from termtally.operators.joins import fits_broadcast, join_null_safe, join_skewed
from termtally.operators.reuse import materialize
from termtally.sources.storage import scratch_folder, new_temp_path

NULL_ID_SENTINEL = 2**63 - 1
CHUNK_BYTES = 1 << 19
BATCH_BYTES = 8 << 20

Store = Callable[[DataFrame], DataFrame]


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null bigint sort key, with null ids sorted last."""
    return F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL)).cast("bigint")


def text_or_empty(text_col: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(text_col, F.lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return the document key: ``doc``, plus ``version`` to distinguish texts that share an id."""
    return {"doc": id_sort_key(), "version": F.xxhash64(text_or_empty())}


def select_as(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Select the given columns, aliasing each to its keyword name."""
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def nest_input_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with ``temp_columns``."""
    return select_as(rows, row=F.struct("*"), **temp_columns)


def restore_input_columns(nested_df: DataFrame, **outputs: Column) -> DataFrame:
    """Unnest the input columns and add ``outputs``, replacing any column with the same name."""
    # Inside a lambda, an earlier alias in the same projection would shadow a temporary column.
    result_df = select_as(
        nested_df, row=F.col("row"), **{f"new {n}": c for n, c in outputs.items()}
    )
    names = nested_df.schema["row"].dataType.names
    columns = {
        n.lower() if n.lower() in outputs else n: F.col("row").getField(n)
        for n in names
    }
    return select_as(
        result_df, **columns | {name: F.col(f"new {name}") for name in outputs}
    )


def with_struct_fields(rows: DataFrame, values: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    nested_df = nest_input_columns(rows, values=values)
    names = nested_df.schema["values"].dataType.names
    return restore_input_columns(
        nested_df, **{name: F.col("values").getField(name) for name in names}
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts into chunks to limit memory use. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy() + 64
    return (texts[chunk] for chunk in chunk_by_size(sizes, CHUNK_BYTES))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer keys on group boundaries, yielding (batch, group sizes)."""
    remainder = None
    for batch in batches:
        chunk_size = batch.num_rows * BATCH_BYTES // (batch.nbytes + 1) + 1
        for offset in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(offset, chunk_size)
            chunk = (
                chunk if remainder is None else pa.concat_batches([remainder, chunk])
            )
            starts, sizes = runs(*(chunk[key].to_numpy() for key in keys))
            if len(starts) > 1:
                yield chunk[: starts[-1]], sizes[:-1]
            remainder = chunk[starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([remainder.num_rows])


def apply_text_udf(
    func: Callable[[list[bytes]], Mapping[str, Sequence]],
    ddl: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` to batches of complete UTF-8 texts and return its columns as a struct."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch):
                yield pa.record_batch(func(texts.to_pylist()), schema).to_struct_array()

    return nondeterministic_arrow_udf(process_batches, ddl)(
        text_or_empty(text_col).cast("binary")
    )


def nondeterministic_arrow_udf(func: Callable, ddl: str) -> Callable[..., Column]:
    """Create an Arrow UDF marked nondeterministic so the optimizer cannot copy it into filters."""
    return F.arrow_udf(func, ddl).asNondeterministic()


def skew_safe_left_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], by: Column
) -> DataFrame:
    """Left-join possibly skewed rows to a materialized lookup table with one row per join key.

    The lookup table is broadcast if its measured size allows. Otherwise each key is salted using
    ``by``, which should vary among the rows of a key.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(rows, F.broadcast(lookup_df), on, "left")
    return join_skewed(rows, lookup_df, on, by)


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    # Small row groups bound the memory of each writer and let later scans split the files.
    rows.write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows as a new table in shared storage, so they survive executor loss."""
    return _write_and_reopen(rows, new_temp_path(rows.sparkSession, "table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``store`` whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, "work") as temp_dir:
        yield lambda rows: _write_and_reopen(rows, f"{temp_dir}/{next(table_ids)}")


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint rows and delete their upstream shuffle files, which are no longer needed."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df
