"""A mergeable quantile sketch stored as a table of counts in logarithmic buckets.

Implements DDSketch (Masson, Rim and Lee, 2019). Every estimate is within ``RELATIVE_ERROR`` of the
true quantile. Merging sums the counts, so the result is independent of partitioning. Each group
has at most a few thousand rows, regardless of input size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
MIN_INDEXABLE_VALUE = 1e-9
ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, BUCKET_GROWTH_FACTOR))


def sketch(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Sketch a non-negative column per group, as ``bucket`` and ``n``. Nulls are skipped."""
    bucket = F.when(
        F.col(column) > MIN_INDEXABLE_VALUE, F.ceil(F.log(BUCKET_GROWTH_FACTOR, column))
    )
    non_null = df.filter(F.col(column).isNotNull())
    return non_null.groupBy(*by, bucket.otherwise(ZERO_BUCKET).alias("bucket")).agg(
        F.count("*").alias("n")
    )


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per group."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each group's value count ``n`` and one quantile column per named probability.

    Each quantile estimates the smallest value whose cumulative fraction reaches that probability.
    """
    window = Window.partitionBy(*by)
    ranked = merge(sketches, by).withColumns(
        {
            "rank": F.sum("n").over(window.orderBy("bucket")),
            "total": F.sum("n").over(window),
        }
    )
    bucket_center = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    value = F.when(F.col("bucket") > ZERO_BUCKET, bucket_center).otherwise(0.0)
    quantile_columns = [
        F.min(F.when(F.col("rank") >= probability * F.col("total"), value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*by).agg(F.sum("n").alias("n"), *quantile_columns)
