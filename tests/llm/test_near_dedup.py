"""Tests for near-duplicate detection against a brute-force, all-pairs Python reference."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from termtally.llm import similarity_join
from termtally.llm.chosen_path import ChosenPathForest
from termtally.llm.components import connected_components
from termtally.llm.frames import store
from termtally.llm.minhash import make_jaccard_comparator, find_clusters, sketch
from termtally.llm.near_dedup import drop_near_duplicates, near_duplicates
from termtally.llm.prefix_filter import build_prefix_blocks
from termtally.llm.similarity_join import LINKS, TaskLimits, SimilarityJoin
from termtally.operators.joins import BROADCAST_SETTING
from termtally.operators.reuse import create_literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import edited, make_edge_case_texts, prose, make_docs_df


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1)} - {()}


def brute_force_near_duplicates(rows, n):
    shingle_sets, groups = [shingles(text, n) for _, text in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(a & b)
        if n_shared and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0]
            for row, other in zip(rows, groups)
            if other == group and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def make_mixed_rows():
    rng = random.Random(1)
    originals = [prose(rng, 100) for _ in range(25)]
    texts = originals + [
        edited(rng, rng.choice(originals), rng.randrange(9)) for _ in range(90)
    ]
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[start : start + 60]) for start in range(0, 100, 5)]
    at_threshold = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts += [*chain, *at_threshold, "one", " ONE\t", "one one", "É b", "é B"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_texts()]


@pytest.mark.parametrize("n, budget", [(2, 1 << 26), (5, 0)])
def test_groups_match_brute_force(spark, configure, n, budget):
    configure({BROADCAST_SETTING: budget})
    rows = make_mixed_rows()
    assert_rows(
        near_duplicates(make_docs_df(spark, rows), n),
        brute_force_near_duplicates(rows, n),
    )


def spy_on_row_counts(monkeypatch, method_name):
    """Patch a ``SimilarityJoin`` method and return a list that records each call's output row count."""
    counts = []
    original_method = getattr(SimilarityJoin, method_name)

    def spy(*args):
        result = original_method(*args)
        counts.append(result.count())
        return result

    monkeypatch.setattr(SimilarityJoin, method_name, spy)
    return counts


def test_node_exceeding_task_limit_is_sliced_and_branched(spark, monkeypatch):
    rng = random.Random(2)
    branch_counts = spy_on_row_counts(monkeypatch, "_branch")
    boilerplate = prose(rng, 60)
    texts = [f"{boilerplate} {prose(rng, 40)}" for _ in range(40)]
    rows = list(enumerate(texts + [edited(rng, text, 5) for text in texts]))
    actual = near_duplicates(
        make_docs_df(spark, rows), 2, limits=TaskLimits(sets=24, slice=2)
    )
    assert_rows(actual, brute_force_near_duplicates(rows, 2))
    assert len(branch_counts) > 2


def test_large_cluster_is_pruned_from_trees_without_losing_single_links(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = " ".join(f"w{i}" for i in range(100))
    cluster = [edited(rng, original, 2) for _ in range(300)]
    neighbors = [f"{member} {prose(rng, 24)}" for member in cluster[:12]]
    rows = list(
        enumerate(cluster + neighbors + [edited(rng, original, 12) for _ in range(30)])
    )
    monkeypatch.setattr(similarity_join, "SCOUTING_TREES", 3)
    slice_counts = spy_on_row_counts(monkeypatch, "_slice")
    candidate_counts = spy_on_row_counts(monkeypatch, "_within_reach")
    actual = near_duplicates(
        make_docs_df(spark, rows), 2, limits=TaskLimits(slice=8, crowd=16)
    )
    assert_rows(actual, brute_force_near_duplicates(rows, 2))
    assert actual.filter("component_id = 0").count() == 312
    assert sum(slice_counts) < 6 * len(rows) and 300 < candidate_counts[0] <= 312


def make_templated_text(i):
    """Build a 70-word text that shares 60 words with every other one (Jaccard similarity 0.75)."""
    return " ".join(
        [*(f"common{n}" for n in range(60)), *(f"own{i}.{n}" for n in range(10))]
    )


def test_template_family_takes_one_round_and_preserves_links(spark, monkeypatch):
    n = 10_000
    original_confirm = SimilarityJoin._confirm
    candidate_counts = []
    # Sharing three non-template words gives a similarity of 63/77, enough to link; two is not enough.
    injected_rows = [
        (
            n + i,
            make_templated_text(n + i).replace(f"own{n + i}.", f"own{i}.", 2 + i % 2),
        )
        for i in range(200)
    ]

    def confirm_spy(join, groups):
        candidate_counts.append(groups.count())
        return original_confirm(join, groups)

    monkeypatch.setattr(SimilarityJoin, "_confirm", confirm_spy)
    branch_counts = spy_on_row_counts(monkeypatch, "_branch")
    rows = [(i, make_templated_text(i)) for i in range(n)] + injected_rows
    actual = near_duplicates(make_docs_df(spark, rows), 1).filter("NOT kept")
    assert_rows(
        actual.select("doc_id", "component_id"), [(n + i, i) for i in range(1, 200, 2)]
    )
    assert (
        branch_counts[1:] == [ChosenPathForest().n_trees * len(rows)]
        and sum(candidate_counts) < 5 * n
    )


def test_varied_template_families_match_brute_force(spark, monkeypatch):
    """Cover a family that fits in a task, one with rare words and varied lengths, and one with no rare words."""
    rng = random.Random(6)
    block_counts = spy_on_row_counts(monkeypatch, "_blocks")

    def make_family(name, n, sample_words):
        template = [f"{name}{k}" for k in range(60)]
        return [
            " ".join(template + [f"{name}.{word}" for word in sample_words()])
            for _ in range(n)
        ]

    texts = make_family("a", 35, lambda: rng.sample(range(150), 10))
    texts += make_family("b", 250, lambda: rng.sample(range(3000), rng.randint(7, 14)))
    texts += make_family("c", 120, lambda: rng.sample(range(70), 18))
    rows = list(enumerate(texts))
    limits = TaskLimits(sets=40, slice=4, crowd=12)
    actual = near_duplicates(
        make_docs_df(spark, rows), 1, ChosenPathForest(leaf_size=8), limits
    )
    assert_rows(actual, brute_force_near_duplicates(rows, 1))
    assert block_counts and 30 < actual.filter("NOT kept").count() < 300


def test_every_similar_pair_shares_a_prefix_block_led_by_the_smaller_set(spark):
    rng = random.Random(7)
    sets = [set(rng.sample(range(14), rng.randint(1, 13))) for _ in range(200)]
    rows = [(0, i, list(shingles)) for i, shingles in enumerate(sets)]
    sets_df = create_literal_table(
        spark, rows, "family bigint, id bigint, shingles array<bigint>"
    )
    member_blocks = defaultdict(set)
    leader_blocks = defaultdict(set)
    for row in build_prefix_blocks(sets_df, 0.8, store).collect():
        member_blocks[row.id].add(row.block)
        leader_blocks[row.id].update([row.block] * row.leads)
    ids_by_size = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    for i, j in combinations(ids_by_size, 2):
        assert leader_blocks[i] & member_blocks[j] or 5 * len(
            sets[i] & sets[j]
        ) < 4 * len(sets[i] | sets[j])


def test_keeps_one_row_per_duplicate_group(spark):
    rng = random.Random(3)
    a, b, c = (prose(rng, 200) for _ in range(3))
    expected = [(1, a), (4, b), (5, c), (6, None), (7, ""), (7, "")]
    duplicates = [(2, edited(rng, a, 2)), (3, a.upper().lower()), (4, b), (None, c)]
    assert_rows(
        drop_near_duplicates(make_docs_df(spark, duplicates + expected)), expected
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
    ]
    actual = connected_components(create_literal_table(spark, edges * 2, LINKS), store)
    expected = [(i, 0) for i in range(1, 300)] + [
        (i, 500) for i in [*range(501, 600), 999]
    ]
    assert_rows(actual, expected)


def test_forest_meets_recall_target_for_threshold_pairs_with_shared_boilerplate():
    rng = np.random.default_rng(5)
    forest = ChosenPathForest(recall=0.99, leaf_size=4)
    n_pairs = 1000
    boilerplate = rng.integers(2**63, size=40, dtype=np.uint64)
    pair_shingles = rng.integers(2**63, size=(n_pairs, 60), dtype=np.uint64)
    sketches = np.array(
        [
            sketch(np.r_[boilerplate, s])
            for row in pair_shingles
            for s in (row[:50], row[10:])
        ]
    )
    found_pairs = set()
    for nodes in forest.top_nodes(sketches).T:
        for node, size in zip(*np.unique(nodes, return_counts=True)):
            members = np.flatnonzero(nodes == node)
            for _, leaf in forest.leaves(node, sketches[members]) if size > 1 else ():
                for group in forest.candidate_groups(sketches, members[leaf]):
                    found_pairs.update(np.flatnonzero(np.bincount(group // 2) == 2))
    assert len(found_pairs) >= 0.99 * n_pairs
    assert (
        ChosenPathForest(recall=0.9).n_trees
        < forest.n_trees
        < ChosenPathForest().n_trees
    )


def test_near_duplicates_are_clustered_in_linear_time():
    sets = [np.append(np.arange(100), 1000 + i) for i in range(500)]
    comparator = make_jaccard_comparator(sets, 0.8)
    comparison_counts = []

    def counting_comparator(candidates):
        return lambda query: comparison_counts.append(len(candidates)) or comparator(
            candidates
        )(query)

    assert list(map(len, find_clusters(500, counting_comparator))) == [500]
    assert sum(comparison_counts) == 499
