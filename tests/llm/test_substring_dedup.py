"""Tests for the run-length index and substring deduplication against brute-force references."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtally.llm import seed_exchange, seeds
from termtally.llm.frames import NULL_ID_SENTINEL
from termtally.llm.run_length_index import RunLengthIndex, build_suffix_array
from termtally.llm.substring_dedup import remove_repeated_strings
from tests.comparing import assert_rows
from tests.llm.corpora import edited, make_edge_case_texts, prose, make_docs_df

STRINGS = st.text("ab\0é", max_size=40).map(str.encode)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 256]), max_size=60))
def test_suffix_array(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(STRINGS, max_size=4), st.lists(STRINGS, max_size=3), st.integers(1, 30))
def test_matching_statistics(texts, patterns, max_length):
    patterns = [*patterns, (b"c".join(texts) * 20)[:600]]
    index = RunLengthIndex(texts)
    joined = b"\xff".join(texts)
    suffixes = [
        pattern[i : i + max_length] for pattern in patterns for i in range(len(pattern))
    ]
    for suffix, n, offset in zip(
        suffixes, *index.matching_statistics(patterns, max_length), strict=True
    ):
        assert n == len(suffix) or suffix[: n + 1] not in joined
        assert (
            n == 0
            or joined[offset : offset + n] == suffix[:n] in texts[index.text_at(offset)]
        )


def test_duplicate_texts_add_at_most_two_runs():
    text = prose(random.Random(1), 300).encode()
    assert RunLengthIndex([text] * 50).n_runs <= RunLengthIndex([text]).n_runs + 2


def brute_force_substring_dedup(rows, window_size):
    docs = [
        (i, NULL_ID_SENTINEL if i is None else i, (text or "").encode())
        for i, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(docs, key=lambda doc: -doc[1]):
        first_seen.update(
            (data[pos : pos + window_size], sort_key)
            for pos in range(len(data) - window_size + 1)
        )
    for doc_id, sort_key, data in docs:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if first_seen[data[pos : pos + window_size]] < sort_key:
                removal_mask[pos : pos + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            removed for removed, _ in groupby(removal_mask)
        ), kept_bytes


def check(spark, rows, window_size, seed_bytes):
    actual = remove_repeated_strings(make_docs_df(spark, rows), window_size, seed_bytes)
    columns = "doc_id", "n_bytes", "n_removed", "size(removed)", "kept_bytes"
    assert_rows(
        actual.selectExpr(*columns), brute_force_substring_dedup(rows, window_size)
    )


def test_near_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    rng = random.Random(2)
    original = prose(rng, 400)
    passage = prose(rng, 60)
    long_text = prose(rng, 9000)
    texts = [edited(rng, original, rng.randrange(30)) for _ in range(20)]
    texts += [f"{prose(rng, 3)} {passage} {prose(rng, 3)}" for _ in range(700)]
    texts += [
        long_text + long_text,
        long_text[16_000:17_000],
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 51,
    ]
    rng.shuffle(texts)
    check(spark, [*enumerate(texts), *make_edge_case_texts()], 50, 32)


@pytest.mark.parametrize("n, seed_bytes", [(12, 3), (9, 9), (1, 24)])
def test_windows_whose_seed_first_occurs_elsewhere(spark, n, seed_bytes):
    rng = random.Random(3)
    check(
        spark, [(i, "".join(rng.choices("ab", k=60))) for i in range(60)], n, seed_bytes
    )


@pytest.mark.parametrize("fan_out", [2, 5])
def test_multilevel_seed_exchange_matches_brute_force(spark, monkeypatch, fan_out):
    monkeypatch.setattr(seed_exchange, "MAX_FAN_OUT", fan_out)
    rng = random.Random(6)
    passages = [prose(rng, 15) for _ in range(40)]
    check(spark, [(i, " ".join(rng.sample(passages, 2))) for i in range(50)], 30, 30)


@pytest.mark.parametrize(
    "n_blocks, n_levels", [(1, 1), (169, 1), (16_900, 2), (169_000, 3)]
)
def test_messages_per_block_are_bounded_by_max_fan_out(n_blocks, n_levels):
    holders = np.zeros(100_000, seed_exchange.HOLDER)
    holders["key"] = np.sort(
        np.frombuffer(random.Random(7).randbytes(800_000), np.uint64)
    )
    exchange = seed_exchange.Exchange.among(n_blocks)
    messages = exchange.report(holders, 0)
    assert exchange.n_levels == n_levels and exchange.fan_out**n_levels >= n_blocks
    assert messages.num_rows <= seed_exchange.MAX_FAN_OUT
    assert np.array_equal(seed_exchange.unpack(messages)[0], holders)


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    router_cls, rng = seeds._Router, random.Random(4)

    def make_short_key_router(window, seed_bytes, attempt, _, *args):
        return router_cls(window, seed_bytes, attempt, 6 + 3 * attempt, *args)

    monkeypatch.setattr(seeds, "_Router", make_short_key_router)
    check(spark, [(i, "".join(rng.choices("ab", k=40))) for i in range(20)], 10, 5)


def test_duplicate_rows_exceeding_block_size(spark, monkeypatch):
    monkeypatch.setattr(seeds, "BLOCK_BYTES", 1000)
    text = prose(random.Random(5), 40)
    check(spark, [(1, text[:80]), *[(2, text)] * 50, (3, text[100:])], 50, 32)


def test_output_text_drops_partial_utf8_characters(spark):
    shared = "-" * 60
    docs = make_docs_df(
        spark, [(1, f"a{shared}é"), (2, f"b{shared}è and more"), (3, None)]
    )
    actual = remove_repeated_strings(docs).select("doc_id", "text", "n_removed")
    assert_rows(actual, [(1, f"a{shared}é", 0), (2, "b and more", 61), (3, "", 0)])
