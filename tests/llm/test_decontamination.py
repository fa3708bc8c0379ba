"""Test block-max WAND against exhaustive scoring, and detection of leaks injected into text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from termtally.llm import bm25
from termtally.llm.decontamination import (
    LeakCriteria,
    LeakMatcher,
    decontaminate,
    find_leaks,
    split_normalized_words,
    unsearchable_items,
)
from termtally.operators.reuse import create_literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import (
    edited,
    make_edge_case_texts,
    prose,
    table,
    make_docs_df,
    words,
)
from tests.plans import get_physical_plan


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_search_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(bm25, "CURSORS_AT_ONCE", 500)
    rng = random.Random(1)
    items = [words(rng, rng.randint(3, 30)) for _ in range(70)]
    queries = [
        {*words(rng, rng.randrange(80)), *rng.choice(items)[: i % 40]}
        for i in range(120)
    ]
    doc_freq = Counter(t for item in items for t in set(item))
    avg_len = sum(map(len, items)) / len(items)

    def score(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_len)
        idf = {
            t: math.log(1 + (len(items) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in query
        }
        return sum(
            idf[t] * 2.2 * item.count(t) / (item.count(t) + length_norm) for t in query
        )

    expected = {
        (q, i): norm_score
        for q, query in enumerate(queries)
        for i, item in enumerate(items)
        if (norm_score := score(query & set(item), item) / score(set(item), item))
        >= threshold - 1e-9
    }
    index = bm25.InvertedIndex(
        split_normalized_words([" ".join(item) for item in items])
    )
    query_words = split_normalized_words([" ".join(query) for query in queries])
    query_ids = np.repeat(np.arange(120), query_words.counts)
    terms = index.term_numbers(query_words.hashes)
    hits = index.search(query_ids[terms >= 0], terms[terms >= 0], threshold)
    assert 0 < len(hits.items) == len(expected)
    assert dict(zip(zip(hits.queries, hits.items), hits.scores)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 3000])
def test_detects_injected_items_at_any_position(spark, max_index_bytes):
    rng = random.Random(2)
    items = list(enumerate(prose(rng, rng.randint(25, 60)) for _ in range(40)))
    separator = " \N{EM DASH}\n"
    perturbations = [
        str,
        str.upper,
        lambda t: t.replace(" ", separator),
        lambda t: edited(rng, t, 1),
    ]
    contaminated = [
        (
            i,
            f"{prose(rng, 3 * i)} {perturbations[i % 4](items[i % 40][1])} {prose(rng, i % 7)}",
        )
        for i in range(130)
    ]
    contaminated.append((130, f"{prose(rng, 60_000)} {items[10][1]}"))
    scrambled = " ".join(sorted(items[0][1].split()))
    clean = [
        *make_edge_case_texts(),
        (200, scrambled),
        *((i, prose(rng, 300)) for i in range(201, 300)),
    ]
    benchmark_df = table(
        spark, "benchmark", [*items, items[0], (50, None), (51, ""), (52, "of the")]
    )
    docs_df = make_docs_df(spark, contaminated + clean)
    result_df = find_leaks(docs_df, benchmark_df, max_index_bytes=max_index_bytes)
    expected = [(i, True, [i % 40]) for i, _ in contaminated] + [
        (i, False, []) for i, _ in clean
    ]
    assert_rows(result_df.select("doc_id", "contaminated", "leaks.item_id"), expected)


def test_questions_and_answers_are_verified_separately(spark):
    rng = random.Random(3)
    question, answer = prose(rng, 30), prose(rng, 8)
    schema = "item_id bigint, question string, answer string"
    items_df = create_literal_table(spark, [(None, question, answer)], schema)
    docs_df = make_docs_df(
        spark, [(1, f"Q: {question} A: {answer}"), (2, question), (3, answer)]
    )
    overlap_cols = "leaks.question_overlap", "leaks.answer_overlap"
    result_df = find_leaks(docs_df, items_df).select("doc_id", *overlap_cols)
    assert_rows(result_df, [(1, [1.0], [1.0]), (2, [1.0], [0.0]), (3, [], [])])
    assert_rows(decontaminate(docs_df, items_df), [(3, answer)])
    assert_rows(decontaminate(docs_df, items_df.limit(0)), docs_df.collect())


def brute_force_leak_scores(items, docs):
    """Return each leak's best score. Items must be plain words, short enough not to be split."""
    sections = [(i, item) for i, item in enumerate(items)]
    sections += [
        (i, q)
        for i, item in enumerate(items)
        if len(q := item[: -(len(item) // 4)]) > 12
    ]
    stride = max(len(section) for _, section in sections)
    avg_len = sum(len(section) for _, section in sections) / len(sections)
    doc_freq = Counter(word for _, section in sections for word in set(section))

    def score(passage, section):
        length_norm = 1.2 * (0.25 + 0.75 * len(section) / avg_len)
        tf = Counter(section)
        idf = {
            t: math.log(1 + (len(sections) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in tf
        }
        return sum(
            idf[t] * 2.2 * n / (n + length_norm) for t, n in tf.items() if t in passage
        )

    def compute_overlap(passage, section):
        n = min(5, len(section))
        text = f" {' '.join(passage)} "
        ngram_spans = (range(start, start + n) for start in range(len(section) - n + 1))
        matched = (
            span
            for span in ngram_spans
            if f" {' '.join(section[i] for i in span)} " in text
        )
        return len(set().union(*matched)) / len(section)

    best_scores = Counter()
    for doc_id, text in enumerate(docs):
        for start in range(0, max(len(text) - stride, 1), stride):
            passage = text[start : start + 2 * stride]
            for item_id, section in sections:
                norm_score = score(passage, section) / score(section, section)
                if norm_score >= 0.5 and compute_overlap(passage, section) >= 0.6:
                    best_scores[doc_id, item_id] = max(
                        best_scores[doc_id, item_id], norm_score
                    )
    return [(*pair, norm_score) for pair, norm_score in best_scores.items()]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 1500])
def test_partial_quote_scores_are_independent_of_sharding(spark, max_index_bytes):
    rng = random.Random(7)
    items = [words(rng, rng.randint(4, 50)) for _ in range(30)]
    quotes = [item[: round(len(item) * rng.uniform(0.3, 1))] for item in items * 6]
    docs = [words(rng, rng.randrange(150)) + quote + words(rng, 20) for quote in quotes]
    expected = brute_force_leak_scores(items, docs)
    assert 60 < len(expected) < 160

    benchmark_df = table(spark, "benchmark", enumerate(map(" ".join, items)))
    docs_df = make_docs_df(spark, enumerate(map(" ".join, docs)))
    result_df = find_leaks(docs_df, benchmark_df, max_index_bytes=max_index_bytes)
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)")
    assert_rows(leaks_df.select("doc_id", "item_id", "score"), expected)
    assert "hashpartitioning" not in get_physical_plan(result_df)


def test_detects_short_and_unspaced_items_and_skips_unsearchable_ones(spark, caplog):
    items = [
        (1, "法国的首都是哪座城市？", "巴黎"),
        (2, "Who wrote Hamlet?", "Shakespeare"),
        (3, "Donaudampfschifffahrt?", None),
        (4, "of the", None),
    ]
    items = create_literal_table(
        spark, items, "item_id bigint, question string, answer string"
    )
    texts = [
        "今天的题目:法国的首都是哪座城市? 巴黎。谢谢",
        "A quiz: who wrote Hamlet - Shakespeare did.",
        "die Donaudampfschifffahrt",
        "Shakespeare, who of the poets wrote Hamlet, 是哪座巴黎的法国城市首都",
    ]
    result_df = find_leaks(make_docs_df(spark, enumerate(texts, 1)), items)
    assert_rows(
        result_df.select("doc_id", "leaks.item_id"),
        [(1, [1]), (2, [2]), (3, [3]), (4, [])],
    )
    assert "1 items are too short" in caplog.text
    assert_rows(unsearchable_items(items), [(4, "of the", "")])


def find_leaks_per_text(items, texts):
    """Return ``(item_id, question_overlap, answer_overlap)`` for every leak in each text."""
    rows = [Row(item_id=i, question=q, answer=a) for i, (q, a) in enumerate(items)]
    leaks_per_text = LeakMatcher(rows, LeakCriteria()).leaks(texts)
    return [
        [(item_id, *overlaps) for item_id, _, *overlaps in leaks]
        for leaks in leaks_per_text
    ]


def test_detects_question_without_its_long_answer():
    rng = random.Random(4)
    question, answer = prose(rng, 20), prose(rng, 200)
    answer_prefix = " ".join(answer.split()[:10])
    texts = [
        f"{prose(rng, 90)} {question} {prose(rng, 90)}",
        f"{question} {answer_prefix}",
    ]
    assert find_leaks_per_text([(question, answer)], texts) == [
        [(0, 1.0, 0.0)],
        [(0, 1.0, 0.05)],
    ]


def test_detects_generic_question_only_with_its_answer():
    question = "Which of the following statements is true?"
    answer = prose(random.Random(5), 30)
    texts = [question, f"{question} {answer}"]
    assert find_leaks_per_text([(question, answer)], texts) == [[], [(0, 1.0, 1.0)]]


def test_detects_excerpt_of_long_item_at_any_offset():
    rng = random.Random(6)
    story = prose(rng, 4800).split()
    items = [(" ".join(story), "yes"), *((prose(rng, 30), "") for _ in range(20))]
    excerpts = [" ".join(story[start : start + 96]) for start in [*range(70), 4704]]
    texts = [
        f"{prose(rng, 5 * i)} quote {excerpt} unquote"
        for i, excerpt in enumerate(excerpts)
    ]
    assert find_leaks_per_text(items, texts) == [[(0, 0.02, 0.0)]] * len(texts)
    assert find_leaks_per_text(
        items, [" ".join([*story, "yes"]), prose(rng, 5000)]
    ) == [[(0, 1.0, 1.0)], []]


@pytest.mark.parametrize(
    "setting", [{"min_score": 0}, {"min_overlap": 2}, {"section_words": 4}]
)
def test_rejects_invalid_criteria(setting):
    with pytest.raises(ValueError):
        LeakCriteria(**setting)
