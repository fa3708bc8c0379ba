"""Quality rules whose thresholds adapt to each language and source.

Signal distributions vary by source: code has many symbols, and some languages have long words.
Each signal is therefore sketched per language and source, and the thresholds reject a document
only if it is an extreme outlier within its own group. There is no fixed percentile cutoff, so no
rows are dropped from a clean source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_lengths,
)
from termtally.llm.frames import (
    skew_safe_left_join,
    apply_text_udf,
    store,
    restore_input_columns,
    with_struct_fields,
    nest_input_columns,
)
from termtally.llm.quantile_sketch import estimate_quantiles, sketch
from termtally.llm.words import Words, ngram_coverage_mask, ngrams, split_words

GROUP_KEY = ("lang", "source")
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
ASCII_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
COUNTS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_echoes bigint"
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that is flagged when too high, and also when too low if ``two_sided``.

    ``least_spread`` is a lower bound on the interquartile range. It handles groups with little
    variation, such as those where nearly every document has the value 0.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self, prefix: str = "") -> Column:
        """Return the ratio, or null if it is undefined."""
        return F.try_divide(prefix + self.count, prefix + self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("echoes", "n_echoes", "n_words", 0.07),
)


def count_signals(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules and ``base_failed``. Null text is treated as empty.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that repeats within the text, and
    ``n_echoes`` counts words equal to the previous word. ``base_failed`` flags documents rejected
    regardless of source: those with fewer than 20 words or more than 30% repeated words.
    """
    doc_counts = with_struct_fields(
        docs, apply_text_udf(_compute_text_counts, COUNTS_SCHEMA)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return doc_counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_text_counts(texts: list[bytes]) -> dict:
    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return get_lengths([text.translate(None, excluded) for text in texts])

    words = split_words(texts)
    text_indices = sizes_to_parent_indices(words.counts)
    repeats_previous = (np.diff(words.hashes) == 0) & (np.diff(text_indices) == 0)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": count_bytes_excluding(WHITE_SPACE + UTF8_CONTINUATIONS),
        "n_symbols": get_lengths(texts) - count_bytes_excluding(SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": get_lengths(lines_by_text),
        "n_capitals": get_lengths(texts) - count_bytes_excluding(ASCII_UPPERCASE),
        "n_echoes": np.bincount(
            text_indices[1:][repeats_previous], minlength=len(texts)
        ),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = ngrams(words, REPEAT_WINDOW)
    keys = windows.hashes + windows.texts.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    starts = windows.firsts[order[np.concatenate([duplicates, duplicates + 1])]]
    covered = np.flatnonzero(
        ngram_coverage_mask(starts, REPEAT_WINDOW, len(words.hashes))
    )
    return np.diff(np.searchsorted(covered, sizes_to_offsets(words.counts)))


def sketch_signals(
    doc_counts: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Sketch each signal per language and source, over the documents that pass the base rules.

    Sketches from separate batches can be combined with a union.
    """
    values = [
        F.struct(F.lit(s.name).alias("signal"), s.value().alias("value"))
        for s in signals
    ]
    rows = doc_counts.filter(~F.col("base_failed")).select(
        *GROUP_KEY, F.inline(F.array(*values))
    )
    return sketch(rows, [*GROUP_KEY, "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    reach: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute the ``<signal>_low`` and ``<signal>_high`` thresholds per language and source.

    Thresholds lie ``reach`` interquartile ranges outside the quartiles. A group with fewer than
    ``min_documents`` documents falls back to the quartiles of its language, or to those of the
    whole corpus if the language is also too small.
    """
    sketches = store(sketches)

    def estimate_quartiles(name: str, *by: str) -> DataFrame:
        estimates = estimate_quantiles(
            sketches, [*by, "signal"], lower=0.25, upper=0.75
        )
        return estimates.select(
            *by, "signal", F.struct("n", "lower", "upper").alias(name)
        )

    lang_quartiles = store(estimate_quartiles("language", "lang"))
    joined = skew_safe_left_join(
        estimate_quartiles("own", *GROUP_KEY),
        lang_quartiles,
        ["lang", "signal"],
        F.col("source"),
    )
    # Corpus-level quartiles have one row per signal, so they are safe to broadcast.
    joined = joined.join(F.broadcast(estimate_quartiles("corpus")), "signal")
    eligible = [
        F.when(F.col(f"{n}.n") >= min_documents, F.col(n)) for n in ("own", "language")
    ]
    quartiles = joined.select(
        *GROUP_KEY, "signal", F.coalesce(*eligible, "corpus").alias("quartiles")
    )
    q1 = F.col("quartiles.lower")
    q3 = F.col("quartiles.upper")
    threshold_columns = []
    for signal in signals:
        margin = reach * F.greatest(q3 - q1, F.lit(signal.least_spread))
        bounds = {
            "low": q1 - margin if signal.two_sided else F.lit(0.0),
            "high": q3 + margin,
        }
        for side, bound in bounds.items():
            signal_bound = F.when(F.col("signal") == signal.name, bound)
            threshold_columns.append(F.max(signal_bound).alias(f"{signal.name}_{side}"))
    return store(quartiles.groupBy(*GROUP_KEY).agg(*threshold_columns))


def apply_thresholds(
    doc_counts: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
) -> DataFrame:
    """Add ``outliers`` (the signals outside their group's thresholds) and the ``kept`` flag.

    Thresholds are inclusive. Groups without thresholds are checked against the base rules only.
    """
    rows = nest_input_columns(doc_counts, **{name: F.col(name) for name in GROUP_KEY})
    rows = skew_safe_left_join(
        rows, thresholds, GROUP_KEY, by=F.struct("row.doc_id", "row.word_chars")
    )
    violations = [
        F.when(
            ~s.value("row.").between(F.col(f"{s.name}_low"), F.col(f"{s.name}_high")),
            s.name,
        )
        for s in signals
    ]
    outliers = F.array_compact(F.array(*violations))
    return restore_input_columns(
        rows,
        kept=~F.col("row.base_failed") & (F.size(outliers) == 0),
        outliers=outliers,
    )


def judge_quality(
    docs: DataFrame, reach: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Return each row's id, language, source, counts and rule results, scanning the texts once.

    Null languages and sources form their own groups, ids pass through unchanged, and duplicate
    rows are each counted. Null or empty text fails the base rules.
    """
    doc_counts = store(
        count_signals(docs.select("doc_id", *GROUP_KEY, "text")).drop("text")
    )
    thresholds = fit_thresholds(
        sketch_signals(doc_counts), SIGNALS, reach, min_documents
    )
    return apply_thresholds(doc_counts, thresholds)


def filter_quality(
    docs: DataFrame, reach: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with their counts.

    Texts are scanned twice to avoid shuffling them.
    """
    doc_counts = count_signals(docs)
    thresholds = fit_thresholds(
        sketch_signals(doc_counts), SIGNALS, reach, min_documents
    )
    return apply_thresholds(doc_counts, thresholds).filter("kept")
