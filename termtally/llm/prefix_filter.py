"""Prefix filtering to find candidate pairs in a family of templated sets (Xiao et al., 2008).

Each set's shingles are ordered by ascending frequency within its family. Similar sets overlap
enough that their first common shingle falls in both prefixes. Template shingles sort last, so sets
that share only the template are never compared. The filter has no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termtally.llm.frames import Store, skew_safe_left_join

ROUNDING_TOLERANCE = 1e-9


def build_prefix_blocks(
    sets: DataFrame, threshold: float, materialize: Store
) -> DataFrame:
    """Assign sets (``family``, ``id``, ``shingles``) to candidate blocks within each family.

    Every similar pair shares a ``block`` in which ``leads`` is true for the smaller set.
    """
    join_keys = ["family", "shingle"]
    sets_with_size = materialize(sets).withColumn("size", F.size("shingles"))
    postings = sets_with_size.select(
        "family", "id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_counts = materialize(
        postings.groupBy(*join_keys).count().filter("count > 1")
    )
    shared = skew_safe_left_join(
        postings, shingle_counts, join_keys, by=F.col("id")
    ).filter("count > 1")
    # If this is the first shingle two sets share, ``rest`` is an upper bound on their overlap.
    max_overlap = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    )

    def could_match(other_size: Column) -> Column:
        min_overlap = threshold / (1 + threshold) * (F.col("size") + other_size)
        return F.col("rest") >= min_overlap * (1 - ROUNDING_TOLERANCE)

    prefixes = shared.withColumn("rest", max_overlap).filter(
        could_match(threshold * F.col("size"))
    )
    is_leader = could_match(F.col("size")).alias("leads")
    block = F.xxhash64(*join_keys).alias("block")
    prefixes = materialize(
        prefixes.select("family", block, "id", "size", "rest", is_leader)
    )
    min_leader_sizes = materialize(
        prefixes.filter("leads").groupBy("block").agg(F.min("size").alias("least"))
    )
    joined = skew_safe_left_join(prefixes, min_leader_sizes, ["block"], by=F.col("id"))
    is_candidate = (F.col("size") >= F.col("least")) & could_match(F.col("least"))
    return materialize(
        joined.filter(is_candidate).select("family", "block", "id", "leads")
    )
