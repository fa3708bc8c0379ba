"""Checkpointing and caching helpers for results that several downstream steps read."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termtally.sources.storage import shared_folder

SMALL_TABLE_ROWS_KEY = "spark.termtally.smallTableRows"
DEFAULT_SMALL_TABLE_ROWS = 20_000

Result = TypeVar("Result")


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def observed(
    frame: DataFrame, action: Callable[[DataFrame], Result], **totals: Column
) -> tuple[Result, dict]:
    """Run an action that reads every row once, and return its result with the observed metrics.

    This avoids a second job just to count or measure the rows.
    """
    observation = Observation()
    observed_df = frame.observe(
        observation, *[total.alias(name) for name, total in totals.items()]
    )
    return action(observed_df), observation.get


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a table embedded in the plan, so Spark knows its size and reads it without Python."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def is_literal(frame: DataFrame) -> bool:
    """Check whether a DataFrame is a literal table or only selects from one. Runs no Spark job."""
    return frame._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def count_rows(frame: DataFrame) -> int:
    """Return the row count, avoiding a Spark job for literal tables."""
    return len(frame.select().collect()) if is_literal(frame) else frame.count()


def pin(frame: DataFrame) -> DataFrame:
    """Materialize a summary for reuse, such as a table with one row per class.

    Small results become literal tables, and larger ones stay checkpointed. A small result
    usually has a single partition, in which case its rows are collected along with the count.
    """
    if is_literal(frame):
        return frame
    max_rows = int(
        frame.sparkSession.conf.get(SMALL_TABLE_ROWS_KEY, str(DEFAULT_SMALL_TABLE_ROWS))
    )
    with_ids = frame.withColumn("_number", F.monotonically_increasing_id())
    first_rows = F.collect_list(F.when(F.col("_number") < max_rows, F.struct("*")))
    checkpointed, metrics = observed(
        with_ids, materialize, n_rows=F.count("*"), rows=first_rows
    )
    if metrics["n_rows"] > max_rows:
        return checkpointed.drop("_number")
    rows = (
        metrics["rows"]
        if len(metrics["rows"]) == metrics["n_rows"]
        else checkpointed.collect()
    )
    return create_literal_table(
        frame.sparkSession, [row[:-1] for row in rows], frame.schema
    )


def coalesce_if_literal(frame: DataFrame) -> DataFrame:
    """Coalesce to one partition if the DataFrame is a literal table, which is known to be small."""
    return frame.coalesce(1) if is_literal(frame) else frame


def summarize(
    frame: DataFrame, by: Sequence[str | Column] = (), **values: Column
) -> DataFrame:
    """Compute named aggregates per ``by`` group, avoiding a shuffle for literal tables."""
    return (
        coalesce_if_literal(frame)
        .groupBy(*by)
        .agg(*[value.alias(name) for name, value in values.items()])
    )
