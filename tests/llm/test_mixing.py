"""Tests for Poisson resampling: copy counts, source proportions and shuffle order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termtally.llm.mixing import (
    mix_sources,
    compute_repetition_rates,
    resample_documents,
)
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.reuse import create_literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import table

RATES_SCHEMA = "source string, rate double"


@pytest.fixture
def docs(spark):
    source_expr = (
        "CASE WHEN id < 9000 THEN 'big' WHEN id < 9500 THEN 'small' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "repeat('x', 1 + id % 2) AS text", source_expr
    )


@pytest.mark.parametrize("rate", [0.0, 0.3, 2.5, 8.0])
def test_copy_counts_match_poisson_inverse_cdf(spark, docs, rate):
    def inverse_cdf(uniform):
        k = 0
        while (uniform := uniform - math.exp(-rate) * rate**k / math.factorial(k)) >= 0:
            k += 1
        return k

    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(1)), 16
    )
    draws = docs.filter("source = 'big'").select("doc_id", hash_bits).collect()
    counts = {doc_id: inverse_cdf(draw / 2**48) for doc_id, draw in draws}
    actual = resample_documents(
        docs, create_literal_table(spark, [("big", rate)], RATES_SCHEMA)
    )
    expected = [(doc_id, copy, n) for doc_id, n in counts.items() for copy in range(n)]
    assert_rows(actual.select("doc_id", "copy", "n_copies"), expected)


def test_high_rate_has_poisson_mean_and_variance(spark, docs):
    resampled = resample_documents(
        docs, create_literal_table(spark, [("small", 900.0)], RATES_SCHEMA)
    )
    stats = (
        resampled.filter("copy = 0")
        .agg(F.avg("n_copies"), F.variance("n_copies"))
        .first()
    )
    assert stats == (pytest.approx(900, abs=5), pytest.approx(900, rel=0.2))


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_text_size_per_source_is_proportional_to_weight(docs, configure, budget):
    configure({BROADCAST_SETTING: budget})
    mixed = mix_sources(docs, {"big": 1, None: 3, "absent": 4}, epochs=2)
    sizes = dict(mixed.groupBy("source").agg(F.sum(F.length("text"))).collect())
    assert sizes == pytest.approx({"big": 7500, None: 22_500}, rel=0.04)


def test_rates_by_temperature(spark):
    rows = [(1, "x" * 90, "a"), (2, "x" * 10, None), (3, None, None), (4, "", "silent")]
    rates = compute_repetition_rates(
        table(spark, "documents", [(i, t, None, s, 0) for i, t, s in rows])
    )
    assert_rows(
        rates,
        [("a", 90, 0.75, 75 / 90), (None, 10, 0.25, 2.5), ("silent", 0, 0.0, 0.0)],
    )


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    def collect_ids(df, seed):
        return [
            row.doc_id for row in mix_sources(df, seed=seed, annotate=False).collect()
        ]

    ids = collect_ids(docs, 1)
    assert ids == collect_ids(docs.repartition(5), 1) != collect_ids(docs, 2)
    direction_counts = Counter((a < b) - (a > b) for a, b in zip(ids, ids[1:]))
    assert (
        direction_counts[1] == pytest.approx(direction_counts[-1], rel=0.1)
        and direction_counts[0] < 10
    )


def test_null_ids_and_texts_are_sampled_and_duplicates_get_equal_copy_counts(spark):
    def resample(rows):
        docs = table(spark, "documents", [(i, text, None, None, 0) for i, text in rows])
        resampled = resample_documents(
            docs, create_literal_table(spark, [(None, 20.0)], RATES_SCHEMA)
        )
        return resampled.select("doc_id", "text", "copy", "n_copies")

    distinct_rows = [(None, "a"), (None, "b"), (1, None), (1, "a")]
    counts = {row[:2]: row.n_copies for row in resample(distinct_rows).collect()}
    assert counts.keys() == set(distinct_rows) and len(set(counts.values())) > 1
    rows = distinct_rows + distinct_rows[::2]
    expected = [
        (*row, copy, counts[row]) for row in rows for copy in range(counts[row])
    ]
    assert_rows(resample(rows), expected)
