"""Bucketed Parquet tables that Spark can join on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each table is registered temporarily
while it is written or opened. The table is external, so dropping it preserves the files, and any
later session can reopen them from the schema and bucket spec alone.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termtally.sources.storage import qualified_path, new_temp_path

BYTES_PER_BUCKET = 64 << 20


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"termtally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def compute_num_buckets(spark: SparkSession, n_bytes: int) -> int:
    """Return a bucket count large enough to use every reducer and fit each bucket in task memory."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // BYTES_PER_BUCKET + 1,
    )


@dataclass(frozen=True)
class Buckets:
    """Layout of a table with the given ``schema``, hashed by ``key`` into ``n_buckets`` buckets."""

    schema: str
    key: str
    n_buckets: int

    @classmethod
    def write(cls, rows: DataFrame, path: str, key: str, n_buckets: int) -> "Buckets":
        """Write a new table. Input partitioned to match the buckets yields one file per bucket."""
        spark = rows.sparkSession
        writer = rows.write.bucketBy(n_buckets, key)
        with _temp_catalog_table(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=qualified_path(spark, path))
        return cls(rows.schema.toNullable().toDDL(), key, n_buckets)

    def open(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the bucketed table at ``path``."""
        location = qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


def write_bucketed(rows: DataFrame, key: str, at_least: int = 1) -> DataFrame:
    """Bucket rows in shared storage so later joins and aggregations on ``key`` avoid a shuffle."""
    spark = rows.sparkSession
    path = new_temp_path(spark, "buckets")
    n_buckets = max(compute_num_buckets(spark, 0), at_least)
    return Buckets.write(rows.repartition(n_buckets, key), path, key, n_buckets).open(
        spark, path
    )
