"""Helpers for inspecting Spark query plans and execution metrics."""

import uuid
from collections.abc import Callable

from pyspark.sql import functions as F


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def count_jobs(spark, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def iter_plan_nodes(plan):
    """Yield a physical plan node and its descendants. Adaptive execution must be disabled."""
    yield plan
    for i in range(plan.children().size()):
        yield from iter_plan_nodes(plan.children().apply(i))


def _run_and_get_plan_nodes(df) -> list:
    df.collect()
    return list(iter_plan_nodes(df._jdf.queryExecution().executedPlan()))


def has_column(node, column: str) -> bool:
    """Return whether the plan node's output schema contains ``column``."""
    return column in list(node.schema().fieldNames())


def get_node_types_with_column(df, column: str) -> set[str]:
    """Return the types of the plan nodes whose output contains ``column``."""
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    return {node.nodeName() for node in nodes if has_column(node, column)}


def count_shuffled_rows(df, column: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles that include ``column``."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _run_and_get_plan_nodes(df)
        if node.nodeName() == "Exchange" and has_column(node, column)
    )


def sum_scan_metric(df, metric: str) -> int:
    """Execute a DataFrame and sum a metric across its Parquet scans."""
    scans = (
        node for node in _run_and_get_plan_nodes(df) if "parquet" in node.nodeName()
    )
    return sum(scan.metrics().apply(metric).value() for scan in scans)


def spy_on_checkpoints(spark, monkeypatch, capture: Callable) -> list:
    """Patch ``checkpoint`` and return a list that records ``capture(df)`` on each call."""
    df_class, captured = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        captured.append(capture(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return captured
