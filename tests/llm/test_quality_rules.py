"""Tests for quality signal counts, quantile sketch accuracy and adaptive thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from termtally.llm.quality_rules import (
    SIGNALS,
    count_signals,
    filter_quality,
    judge_quality,
)
from termtally.llm.quantile_sketch import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    sketch,
)
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.reuse import create_literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, prose, table, make_docs_df

WORD = re.compile(r"[^ \t-\r]+")


def expected_quality_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return *counts, len(lines) - len(set(lines)), n_repeated, failed


def test_signal_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = [prose(rng, 9) + " " for _ in range(9)] + [
        "a\n",
        "a \n",
        "\n",
        "<#>\v",
        "é " * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(200)]
    texts += [" ".join(map(str, [*range(9), *range(n)])) for n in (50, 51)]
    rows = [*enumerate(texts), *make_edge_case_texts()]
    actual = count_signals(make_docs_df(spark, rows))
    other_cols = ["n_lines", "n_capitals", "n_echoes"]
    assert_rows(
        actual.drop("text", *other_cols),
        [(i, *expected_quality_counts(text or "")) for i, text in rows],
    )
    actual = count_signals(make_docs_df(spark, [(1, "Ha Ha\n\nHa ha"), (2, "ha É")], 1))
    assert_rows(actual.select(*other_cols), [(2, 3, 2), (1, 0, 0)])


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.r_[np.zeros(300), np.random.default_rng(2).lognormal(0, 3, 1700)]
    rows = [(i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    rows = create_literal_table(spark, rows, "part int, value double")
    partial_sketches = sketch(rows, ["part"], "value")
    assert_rows(merge(partial_sketches, []), sketch(rows, [], "value").collect())
    probabilities = {"a": 0.1, "b": 0.25, "c": 0.75, "d": 1.0}
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    actual = estimate_quantiles(partial_sketches, [], **probabilities).first()
    assert list(actual) == pytest.approx([2000, *exact_quantiles], rel=RELATIVE_ERROR)


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_thresholds_adapt_to_each_source(spark, configure, budget):
    configure({BROADCAST_SETTING: budget})
    rng = random.Random(3)

    def make_code():
        return prose(rng, 80).replace(" ", " && ")

    def make_prose():
        return prose(rng, 80)

    cases = [
        *[(make_prose, "en", "news", True)] * 300,
        *[(make_code, "en", "code", True)] * 60,
        *[(make_code, "xx", "code", True)] * 60,
        *[(make_prose, None, None, True)] * 60,
        (make_code, "en", "news", False),
        (make_code, None, None, False),
        (make_code, "en", "tiny", False),
        (make_code, "xx", "tiny", True),
        (make_prose, "rare", "tiny", True),
        (lambda: make_prose().upper(), "en", "news", False),
        (lambda: re.sub(r"\w+ ", r"\g<0>" * 3, make_prose()), "en", "news", False),
        (lambda: "too short", "en", "news", False),
        (lambda: None, "none", "usable", False),
    ]
    rows = [
        (i, make_text(), lang, source, None)
        for i, (make_text, lang, source, _) in enumerate(cases)
    ]
    docs = table(spark, "documents", rows)
    expected_flags = [case[3] for case in cases]
    assert_rows(judge_quality(docs).select("doc_id", "kept"), enumerate(expected_flags))
    expected_rows = [
        row for row, should_keep in zip(rows, expected_flags) if should_keep
    ]
    assert_rows(filter_quality(docs).select(*docs.columns), expected_rows)


def test_outlier_detection_matches_exact_quartiles_away_from_iqr_bounds(spark):
    rng, iqr_multiplier = random.Random(4), 0.5

    def make_text(mean_symbols):
        symbols = "#" * round(rng.expovariate(1 / mean_symbols))
        return f"{prose(rng, 60)} {symbols}"

    sources = {"tidy": 10, "busy": 60}
    rows = [
        (i, make_text(n), "en", s, None)
        for i, (s, n) in enumerate([*sources.items()] * 200)
    ]
    results, decisions = (
        judge_quality(table(spark, "documents", rows), iqr_multiplier).collect(),
        [],
    )
    for source in sources:
        group = [row for row in results if row.source == source]
        is_outlier, is_near_bound = np.zeros((2, len(group)), bool)
        for signal in SIGNALS:
            values = np.array([row[signal.count] / row[signal.per] for row in group])
            q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
            margin = iqr_multiplier * max(q3 - q1, signal.least_spread)
            lower_bound = q1 - margin if signal.two_sided else -1
            upper_bound = q3 + margin
            is_outlier |= (values < lower_bound) | (values > upper_bound)
            tolerance = (1 + 2 * iqr_multiplier) * RELATIVE_ERROR * q3
            is_near_bound |= (
                np.minimum(abs(values - lower_bound), abs(values - upper_bound))
                <= tolerance
            )
        decisions += [
            (r.kept, not outlier)
            for r, outlier, near in zip(group, is_outlier, is_near_bound)
            if not near
        ]
    assert all(actual == expected for actual, expected in decisions)
    assert decisions.count((True, True)) > 200 and decisions.count((False, False)) > 30
