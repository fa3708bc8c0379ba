"""Number and rank rows without sorting a whole table or group in a single task."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.operators.joins import join_classes
from termtally.operators.reuse import is_literal, create_literal_table, materialize, pin


def add_row_numbers_by_chunk(
    df: DataFrame,
    chunk_cols: Sequence[str],
    name: str,
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add row numbers to presorted rows, restarting for each ``by`` group.

    ``chunk_cols`` identify and order chunks of rows that are each contiguous within one
    partition, such as file splits. The running total is computed over one row per chunk.
    """
    keys = [*by, *chunk_cols]
    with_ids = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
    chunk_sizes = with_ids.groupBy(*keys).agg(
        F.min("_id").alias("_first"), F.count("*").alias("_size")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*by).orderBy(*chunk_cols)
    ) - F.col("_size")
    offsets = chunk_sizes.select(
        *keys, (start + rows_before - F.col("_first")).alias("_shift")
    )
    output_cols = [column for column in df.columns if column not in chunk_cols]
    row_number = F.col("_id") + F.col("_shift")
    return join_classes(with_ids, offsets, keys).select(
        *output_cols, row_number.alias(name)
    )


def index_labels(classes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``label_index``, each class's zero-based position in label byte order."""
    classes = pin(classes)
    if not is_literal(classes):
        sort_cols = [*by, "label"]
        sorted_classes = classes.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        with_partition_ids = sorted_classes.withColumn("_range", F.spark_partition_id())
        return add_row_numbers_by_chunk(
            with_partition_ids, ["_range"], "label_index", by
        )
    # Python compares strings by code point, which is also the order of their UTF-8 bytes.
    rows = sorted(classes.collect(), key=lambda row: row.label)
    counters = defaultdict(count)
    indexed_rows = [
        (*row, next(counters[tuple(row[key] for key in by)])) for row in rows
    ]
    schema = classes.selectExpr("*", "0L AS label_index").schema
    return create_literal_table(classes.sparkSession, indexed_rows, schema)


def count_classes(indexed_classes: DataFrame) -> int:
    """Count the classes indexed by ``index_labels``. For multiple models, return the maximum."""
    if is_literal(indexed_classes):
        return max(
            (row.label_index + 1 for row in indexed_classes.collect()), default=0
        )
    return indexed_classes.agg(F.zeroifnull(F.max("label_index") + 1)).first()[0]


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank in ``place``.

    For ``k`` up to 1,000, Spark applies the limit within each task before the shuffle,
    so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_k = df.withColumn("place", row_number).filter(F.col("place") <= k)
    return top_k.withColumn("place", F.col("place").cast("bigint"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, using map-side aggregation."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)
