"""Test lookup-table scores against matrix products, and mined negatives against brute force."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termtally.errors import InputError
from termtally.llm.four_russians import BitPlanes, SubsetSums
from termtally.llm.hard_negatives import GridConfig, mine_hard_negatives
from tests.comparing import assert_rows
from tests.llm.corpora import table

TINY_GRID = GridConfig(
    block_bytes=12_000, shard_components=2000, pack_rows=7, table_entries=2000
)


def brute_force_hard_negatives(
    rows, is_anchor, n_positives=5, n_negatives=5, band=(80, 100)
):
    """Yield the expected output for valid ``(vec_id, embedding, label)`` rows with unique IDs."""
    vectors = {
        i: [math.floor(256 * float(np.float32(x))) for x in xs] for i, xs, _ in rows
    }
    for anchor, _, anchor_label in filter(lambda row: is_anchor(row[0]), rows):
        scores = {
            i: sum(x * y for x, y in zip(vectors[anchor], v))
            for i, v in vectors.items()
        }
        ranked = sorted(rows, key=lambda row: (-scores[row[0]], row[0]))
        positives = [
            i for i, _, label in ranked if label == anchor_label and i != anchor
        ]
        candidates = [i for i, _, label in ranked if label != anchor_label]
        for positive in positives[:n_positives]:
            low, high = (percent * scores[positive] for percent in band)
            negatives = [i for i in candidates if low <= 100 * scores[i] <= high]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_random_rows(seed, n):
    """Generate rows where a third share a vector and about half a label, so scores often tie."""
    rng = random.Random(seed)
    vectors = [
        [rng.gauss(0.1, 0.3) for _ in range(rng.choice([3, 11, 11, 20]))]
        for _ in range(n)
    ]
    labels = rng.choices([0, 0, 0, 1, 2, -3], k=n)
    return [(i - 20, vectors[i if i % 3 else 0], labels[i]) for i in range(n)]


@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 1, 127, 128, 4096, 2**28]),
    st.integers(1, 4),
)
def test_lookup_scores_match_exact_dot_products(seed, max_abs, n_groups):
    rng = np.random.default_rng(seed)
    anchors, candidates = (
        rng.integers(-max_abs, max_abs + 1, (n, 8 * n_groups)) for n in (5, 9)
    )
    anchors[0], anchors[1], candidates[0] = max_abs, -max_abs, max_abs
    scores = SubsetSums(anchors).scores(BitPlanes.of(candidates))
    assert np.array_equal(scores, candidates @ anchors.T)
    low_dim_scores = SubsetSums(anchors).scores(BitPlanes.of(candidates[:, :8]))
    assert np.array_equal(low_dim_scores, candidates[:, :8] @ anchors[:, :8].T)


@pytest.mark.parametrize(
    "grid", [GridConfig(), TINY_GRID], ids=["few_cells", "many_cells"]
)
def test_negatives_match_brute_force(spark, grid):
    rows = make_random_rows(1, 240)
    is_anchor = F.col("vec_id") % 8 == 0
    result_df = mine_hard_negatives(
        table(spark, "embeddings", rows), is_anchor, grid=grid
    )
    expected = list(brute_force_hard_negatives(rows, lambda i: i % 8 == 0))
    assert len(expected) > 400
    assert_rows(result_df, expected)


def test_all_rows_as_anchors_with_custom_counts_and_band(spark):
    rows = make_random_rows(2, 60)
    options = {"n_positives": 2, "n_negatives": 9, "band": (0, 95)}
    result_df = mine_hard_negatives(table(spark, "embeddings", rows), **options)
    assert_rows(result_df, brute_force_hard_negatives(rows, lambda i: True, **options))


def test_handles_invalid_rows_band_boundaries_column_collisions_and_empty_input(spark):
    valid_rows = [
        (1, [1 / 256], 0),
        (2, [100 / 256], 0),
        (3, [-1.0], 0),
        (4, [], 0),
        *[(n, [n / 256, 5.0], 1) for n in (0, 79, 80, 100, 101, -250)],
    ]
    invalid_rows = [
        (None, [0.35], 1),
        (11, None, 1),
        (12, [0.35], None),
        *[(13, [0.35, value], 1) for value in (None, math.nan, math.inf, -math.inf)],
    ]
    duplicates = [valid_rows[1], (2, [9.0], 0), (2, [0.35], 1)]
    colliding_cols = {
        name: F.lit("theirs")
        for name in ("id", "vector", "given", "score", "is_anchor")
    }
    embeddings_df = table(
        spark, "embeddings", valid_rows + invalid_rows + duplicates
    ).withColumns(colliding_cols)
    result_df = mine_hard_negatives(embeddings_df, F.col("vec_id") == 1)
    assert_rows(
        result_df,
        [(1, 2, 1, 100, 100, 100), (1, 2, 2, 80, 100, 80), (1, 4, 1, 0, 0, 0)],
    )
    for input_df in (embeddings_df.limit(0), embeddings_df.filter("vec_id = 1")):
        empty_df = mine_hard_negatives(input_df)
        assert empty_df.dtypes == result_df.dtypes and not empty_df.collect()


def test_score_overflow_raises_input_error(spark):
    with pytest.raises(InputError, match="64 bits"):
        mine_hard_negatives(table(spark, "embeddings", [(1, [1e30], 0)]))
