"""Spark session defaults tuned for these jobs, with memory and concurrency helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default every sort and aggregation starts by zeroing a page of up to 64 MB.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No session adds its own artifacts, and per-session class loaders slow code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # By default a batch holds up to 64 MB of text, and each Python task keeps several copies.
    ARROW_BATCH_SETTING: str(8 << 20),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("termtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size used by ``build_session``, unless one is already configured."""
    max_batch_bytes = spark.conf.get(
        ARROW_BATCH_SETTING, DEFAULT_SETTINGS[ARROW_BATCH_SETTING]
    )
    spark.conf.set(ARROW_BATCH_SETTING, max_batch_bytes)


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest JVM heap limit across the driver and executors, in bytes."""
    driver_heap = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    context = spark.sparkContext._jsc.sc()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() << 20)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small jobs do not leave cores idle.

    Waits for all steps to finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
