"""Parse, audit, merge and render text models: tables of ``file_name``, ``line_no`` and ``line``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.errors import ModelError
from termtally.functions import model_text
from termtally.functions.model_text import (
    DOC_COUNTS_FILE,
    MODEL_FILES,
    NARROW_MAX_DIGITS,
    TERM_COUNTS_FILE,
    TOKEN_TOTALS_FILE,
)
from termtally.functions.tokens import truncate_at_hyphen
from termtally.operators.model import COMPAT, Model, Preset
from termtally.operators.reuse import materialize, pin


def _is_in_file(name: str) -> Column:
    return F.col("file_name") == name


def parse_model_lines(
    lines: DataFrame, max_digits: int = NARROW_MAX_DIGITS
) -> DataFrame:
    """Add ``ok`` and, for well-formed lines, ``label``, untruncated ``term`` and count ``n``."""
    key, is_valid = F.col("_key"), F.col("ok")
    has_term = _is_in_file(TERM_COUNTS_FILE)
    label = F.when(has_term, model_text.parse_key_label(key)).otherwise(key)
    term = F.when(has_term, model_text.parse_key_term(key))
    is_valid_term = ~has_term | (F.btrim(term, F.lit("-")) != "")
    count = model_text.parse_line_count(F.col("line"))
    return (
        lines.withColumn("_key", model_text.parse_line_key(F.col("line"), max_digits))
        .withColumn(
            "ok", F.col("file_name").isin(*MODEL_FILES) & (label != "") & is_valid_term
        )
        .withColumns(
            {
                "label": F.when(is_valid, label),
                "term": F.when(is_valid, term),
                "n": F.when(is_valid, count),
            }
        )
        .drop("_key")
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that could not be parsed, with their positions."""
    return parsed.filter(~F.col("ok")).drop("ok", "label", "term", "n")


def require_well_formed(parsed: DataFrame) -> None:
    """Raise ``ModelError`` for the first malformed line, if any."""
    malformed = get_malformed_lines(parsed)
    first_malformed = malformed.orderBy(*malformed.columns).first()
    if first_malformed is not None:
        raise ModelError(f"malformed model line: {first_malformed.asDict()}")


def _get_last_counts(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate keys per file, keeping the last count and adding occurrences as ``n_lines``."""
    return (
        parsed.filter("ok")
        .groupBy(*by, "file_name", "label", "term")
        .agg(F.max_by("n", "line_no").alias("n"), F.count("*").alias("n_lines"))
    )


def _sum_for_file(name: str, value: Column | None = None) -> Column:
    return F.sum(F.when(_is_in_file(name), F.col("n") if value is None else value))


def model_from_lines(parsed: DataFrame, preset: Preset = COMPAT) -> Model:
    """Build a model from parsed lines without truncating terms. Missing counts default to 0."""
    counts = materialize(_get_last_counts(parsed).drop("n_lines"))
    stats = counts.groupBy("label").agg(
        F.zeroifnull(_sum_for_file(DOC_COUNTS_FILE)).alias("n_docs"),
        F.zeroifnull(_sum_for_file(TOKEN_TOTALS_FILE)).alias("n_tokens"),
        F.count("term").alias("n_terms"),
    )
    return Model(
        counts.filter(_is_in_file(TERM_COUNTS_FILE)).drop("file_name"),
        pin(stats),
        preset,
    )


def compat_model_from_lines(parsed: DataFrame) -> Model:
    """Build a ``compat`` model, keeping the last line when hyphen-truncated terms collide.

    In a sorted file, line order is the byte order of the full terms, but files may be unsorted.
    """
    truncated = parsed.withColumn("term", truncate_at_hyphen(F.col("term")))
    return model_from_lines(truncated, replace(COMPAT, cut_hyphens=False))


def audit_models(parsed: DataFrame) -> DataFrame:
    """Report each file's counts and whether they are ``consistent``, per ``model_id`` and class."""
    class_stats = (
        _get_last_counts(parsed, ["model_id"])
        .groupBy("model_id", "label")
        .agg(
            _sum_for_file(DOC_COUNTS_FILE).alias("n_docs"),
            _sum_for_file(TOKEN_TOTALS_FILE).alias("stated_tokens"),
            F.zeroifnull(_sum_for_file(TERM_COUNTS_FILE)).alias("summed_tokens"),
            F.count("term").alias("n_terms"),
            F.zeroifnull(_sum_for_file(TERM_COUNTS_FILE, F.col("n_lines") - 1)).alias(
                "n_repeats"
            ),
        )
    )
    is_consistent = (
        (F.zeroifnull("n_docs") > 0)
        & (F.col("n_repeats") == 0)
        & (F.zeroifnull("stated_tokens") == F.col("summed_tokens"))
    )
    return class_stats.withColumn("consistent", is_consistent)


def count_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return ``n_lines`` and ``n_malformed`` per ``model_id``."""
    return parsed.groupBy("model_id").agg(
        F.count("*").alias("n_lines"), F.count_if(~F.col("ok")).alias("n_malformed")
    )


def merge_models(parsed: DataFrame) -> DataFrame:
    """Sum counts across all models, ignoring stored token totals because they may be wrong."""
    return (
        _get_last_counts(parsed.filter(~_is_in_file(TOKEN_TOTALS_FILE)), ["model_id"])
        .groupBy("label", "term")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > 0)
    )


def fits_text_format() -> Column:
    """Return whether a counts row can round-trip through the text format."""
    term = F.col("term")
    return model_text.label_fits(F.col("label")) & (
        term.isNull() | model_text.term_fits(term)
    )


def get_rejected_counts(counts: DataFrame) -> DataFrame:
    """Return rows the text format cannot represent; ``reason`` is ``label`` or ``term``."""
    reason = F.when(model_text.label_fits(F.col("label")), "term").otherwise("label")
    return counts.filter(~fits_text_format()).withColumn("reason", reason)


def sort_by_key(counts: DataFrame) -> DataFrame:
    """Return ``key`` and ``n`` in key byte order, which differs from ``(label, term)`` order."""
    key = model_text.encode_term_key(F.col("label"), F.col("term"))
    return counts.select(key.alias("key"), "n").orderBy("key")


def build_model_files(counts: DataFrame) -> dict[str, DataFrame]:
    """Build the sorted ``key`` and ``n`` rows for each text model file from a counts table."""
    terms = counts.filter(F.col("term").isNotNull())
    totals = terms.groupBy("label").agg(
        F.lit(None).alias("term"), F.sum("n").alias("n")
    )
    return {
        DOC_COUNTS_FILE: sort_by_key(counts.filter(F.col("term").isNull())),
        TERM_COUNTS_FILE: sort_by_key(terms),
        TOKEN_TOTALS_FILE: sort_by_key(totals),
    }
