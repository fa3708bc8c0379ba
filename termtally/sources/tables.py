"""Read and write the standard tables in a data directory, each stored as ``<name>.parquet``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termtally.session import run_concurrently

# Spark's minimum file split size under the default configuration.
BYTES_PER_SPLIT = 4 << 20
LABELLED_DOCS_SCHEMA = "doc_id bigint, label string, content string"
MODEL_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "corpus_files": "file_path string, content string",
    "class_list": "label string, taxonomy string",
    "train_docs": LABELLED_DOCS_SCHEMA,
    "test_docs": LABELLED_DOCS_SCHEMA,
    "train_changes": (
        "change_id bigint, doc_id bigint, op string, label string, content string, "
        "changed_at timestamp"
    ),
    "incoming_docs": (
        "doc_id bigint, feed string, published_at timestamp, received_at timestamp, content string"
    ),
    "doc_reviews": "review_id bigint, doc_id bigint, label string, reviewed_at timestamp",
    "model_lines": MODEL_LINES_SCHEMA,
    "batch_model_lines": f"model_id bigint, {MODEL_LINES_SCHEMA}",
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(
    df: DataFrame, *unique_key: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores. Large inputs are returned unchanged.

    Tokenizing costs far more than reading, and Parquet cannot be split below a row group.
    Partitioning by a unique key avoids later shuffles on that key. If ``df`` is a derived
    DataFrame, pass its source table as ``scan`` for the size estimate.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    scan = df if scan is None else scan
    n_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = n_bytes < n_cores * BYTES_PER_SPLIT and len(scan.inputFiles()) < n_cores
    return df.repartition(n_cores, *unique_key) if is_small else df


def write_table(
    table: DataFrame, path: str, folders: tuple[str, ...] = ()
) -> DataFrame:
    """Write a new Parquet table partitioned by the columns in ``folders``, and read it back.

    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    The explicit schema keeps partition values as strings, so ``01`` and ``1`` stay distinct.
    """
    output_df = table.hint("rebalance", *folders) if folders else table
    output_df.write.parquet(path, partitionBy=list(folders))
    return (
        table.sparkSession.read.schema(table.schema)
        .parquet(path)
        .select(*table.columns)
    )


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables to subdirectories concurrently, and read them back."""
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *writes)))
