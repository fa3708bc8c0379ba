"""Near-duplicate detection by a chosen-path set similarity join on MinHash sketches.

Each text is reduced to a sketch and a digest of its shingle set. Identical sets are deduplicated,
and ``similarity_join`` clusters the distinct sets. Every match is verified against the full sets
of 64-bit shingle hashes, and ``ChosenPathForest`` controls the false negative rate.
"""

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.arrays import get_lengths
from termtally.llm.chosen_path import ChosenPathForest
from termtally.llm.frames import (
    document_key_columns,
    apply_text_udf,
    select_as,
    store,
    text_or_empty,
    with_struct_fields,
    working_tables,
    nest_input_columns,
)
from termtally.llm.minhash import build_shingle_sets, sketch
from termtally.llm.similarity_join import (
    TaskLimits,
    SimilarityJoin,
    with_component_root,
)
from termtally.operators.joins import broadcast_if_small, join_skewed

SETS_PER_FILE = 200_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest | None = None,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity (default threshold 0.8).

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    cluster) and ``kept`` (whether the two ids are equal). Null, empty and blank texts have no
    shingles and match nothing. Rows with a null id are matched normally, but represent a cluster
    only if it has no other ids. Rows that share an id are each matched on their own text. Other
    columns are not read.
    """
    grouped = _group_near_duplicates(
        docs, shingle_words, forest or ChosenPathForest(), limits
    )
    component = F.coalesce("leader.doc_id", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component).alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest | None = None,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep one unchanged row with the smallest id from each ``near_duplicates`` cluster.

    Identical rows are also deduplicated. Rows with no words are always kept.
    """
    grouped = _group_near_duplicates(
        docs, shingle_words, forest or ChosenPathForest(), limits
    )
    is_leader = (F.col("doc") == F.col("leader.doc")) & (
        F.col("version") == F.col("leader.version")
    )
    members = store(
        grouped.select("doc", "version", is_leader.alias("leads")).dropna().distinct()
    )
    rows = nest_input_columns(docs, **document_key_columns()).join(
        members.hint("merge"), ["doc", "version"], "left"
    )
    leaders = rows.filter("leads").dropDuplicates(["doc", "version"])
    return rows.filter("leads IS NULL").union(leaders).select("row.*")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, forest: ChosenPathForest, limits: TaskLimits
) -> DataFrame:
    """Return each row's keys, shingle count and cluster ``leader`` (null for singletons)."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    texts = select_as(
        docs, doc_id=F.col("doc_id"), **document_key_columns(), text=text_or_empty()
    )
    with working_tables(docs.sparkSession) as write:
        fingerprints = write(_fingerprint_texts(texts, shingle_words))
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_files = max(fingerprints.count() // SETS_PER_FILE, 2 * n_cores)

        def materialize(df: DataFrame) -> DataFrame:
            """Coalesce and write a narrow table, avoiding one small file per shuffle partition."""
            return write(df.coalesce(n_files))

        sets = materialize(_deduplicate_sets(fingerprints))

        def load_shingles(ids: DataFrame) -> DataFrame:
            doc_keys = sets.join(ids.hint("merge"), "id").select(
                "id", "first.doc", "first.version"
            )
            matched = texts.join(
                broadcast_if_small(materialize(doc_keys)), ["doc", "version"]
            )
            return matched.dropDuplicates(["id"]).select(
                "id", _shingles_column(shingle_words)
            )

        sketches = sets.select("id", "n_shingles", "sketch")
        roots = SimilarityJoin(
            sketches, load_shingles, forest, limits, materialize
        ).components()
        sets_with_root = materialize(with_component_root(sets.drop("sketch"), roots))
        clusters = sets_with_root.groupBy("root").agg(
            F.min("first").alias("leader"), F.sum("n").alias("n")
        )
        leaders = clusters.filter("n > 1").select("root", "leader")
        sets_with_leader = join_skewed(
            sets_with_root, leaders, ["root"], by=F.col("id"), how="inner"
        )
        grouped = join_skewed(
            fingerprints,
            sets_with_leader.select("digest", "leader"),
            ["digest"],
            by=F.col("doc"),
        )
        return store(grouped.drop("digest", "sketch").coalesce(n_files))


def _fingerprint_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(batch: list[bytes]) -> dict:
        sets = build_shingle_sets(batch, shingle_words)
        return {
            "n_shingles": get_lengths(sets),
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "sketch": [sketch(shingles).tobytes() for shingles in sets],
        }

    columns = apply_text_udf(
        compute_fingerprints, "n_shingles bigint, digest binary, sketch binary"
    )
    return with_struct_fields(texts, columns).drop("text")


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    grouped = fingerprints.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    return grouped.agg(
        F.min(F.struct("doc", "version", "doc_id")).alias("first"),
        F.count("*").alias("n"),
        F.first("sketch").alias("sketch"),
    ).withColumn("id", F.monotonically_increasing_id())


def _shingles_column(shingle_words: int) -> Column:
    def compute_shingles(batch: list[bytes]) -> dict:
        return {
            "shingles": [
                hashes.view(np.int64)
                for hashes in build_shingle_sets(batch, shingle_words)
            ]
        }

    return apply_text_udf(compute_shingles, "shingles array<bigint>")["shingles"].alias(
        "shingles"
    )
