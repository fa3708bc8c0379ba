"""Queries that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.llm.decontamination import find_leaks
from termtally.llm.frames import store, with_struct_fields
from termtally.llm.html_extraction import extract_main_text
from termtally.llm.line_dedup import remove_repeated_lines
from termtally.llm.mixing import mix_sources
from termtally.llm.near_dedup import near_duplicates
from termtally.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    score_quality,
)
from termtally.llm.quality_rules import judge_quality
from termtally.llm.secret_scan import SECRET_PATTERNS, RANDOM_KIND, find_secrets
from termtally.llm.substring_dedup import remove_repeated_strings
from termtally.llm.tables import read_table
from termtally.llm.token_alignment import (
    compute_alignment,
    count_links,
    score_links,
    summarize_alignment,
)
from termtally.llm.token_files import read_token_files, write_token_files
from termtally.session import configure_arrow_batch_size
from termtally.sources.storage import new_temp_path


def _load_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load a text table. Each query is a standalone job, so this also sets the Arrow batch size."""
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over word bigrams."""
    return near_duplicates(_load_text_table(spark, data_dir), shingle_words=2)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of pattern matches, and all spans."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_load_text_table(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(format_spans(filter_secrets(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and overlap metrics."""
    docs = _load_text_table(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    metrics = ("score", "question_overlap", "answer_overlap")
    return find_leaks(docs, items).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *[F.zeroifnull(F.array_max(f"leaks.{name}")).alias(name) for name in metrics],
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sequences of three or more lines, keeping the first occurrence."""
    cleaned = remove_repeated_lines(_load_text_table(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(_load_text_table(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns each document's removal counts and a digest of its remaining bytes.
    """
    return remove_repeated_strings(_load_text_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's location, length and checksum."""
    path = new_temp_path(spark, "tokens")
    write_token_files(_load_text_table(spark, data_dir), path)
    return read_token_files(spark, path, with_ids=False)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(_load_text_table(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and rule results, using thresholds per language and source."""
    return judge_quality(_load_text_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out 20% of labels."""
    docs = _load_text_table(spark, data_dir)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score links by corpus frequency."""
    docs = _load_text_table(spark, data_dir).select("doc_id", "text")
    aligned = store(
        with_struct_fields(docs, summarize_alignment(compute_alignment(spark))).drop(
            "text"
        )
    )
    return score_links(aligned, count_links(aligned)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.size("links").cast("bigint").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )
