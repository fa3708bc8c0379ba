"""Tests for merge path against brute force, and token alignment against the tokenizer libraries."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termtally.llm import merge_path
from termtally.llm.byte_tokens import load_tokenizer
from termtally.llm.token_alignment import (
    align_tokens,
    count_links,
    score_links,
    summarize_alignment,
)
from termtally.llm.vocabularies import read_bytes, read_ranks
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, prose, make_docs_df

TOKENIZER_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
FRAGMENTS = [
    *"ae.,; \t\n\r'1é語\x85\xa0 \0",
    "the",
    "  ",
    "'s",
    "</s>",
    "<|endoftext|>",
    "<0x41>",
]


@cache
def libraries():
    """Load both reference tokenizers, plus tokenizer A's token bytes from its tiktoken file."""
    tokenizer_a = Tokenizer.from_buffer(read_bytes(TOKENIZER_FILES[0]))
    tokenizer_a.encode_special_tokens = True
    bytes_by_id = {
        rank: token for token, rank in read_ranks("byte_bpe_50k.tiktoken").items()
    }
    return (
        tokenizer_a,
        bytes_by_id,
        SentencePieceProcessor(model_proto=read_bytes(TOKENIZER_FILES[1])),
    )


@cache
def cached_tokenizers():
    return [load_tokenizer(file, read_bytes(file)) for file in TOKENIZER_FILES]


def piece_bytes(piece):
    if re.fullmatch("<0x..>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def tokenize_with_offsets(text):
    """Return each tokenizer's ``(id, end offset)`` pairs, or empty lists if either fails to round-trip."""
    tokenizer_a, bytes_by_id, tokenizer_b = libraries()
    a = [
        (i, bytes_by_id[i])
        for i in tokenizer_a.encode(f" {text or ''}", add_special_tokens=False).ids
    ]
    b = [
        (i, piece_bytes(tokenizer_b.id_to_piece(i)))
        for i in tokenizer_b.encode(text or "")
    ]
    if not text or any(
        b"".join(s for _, s in side) != f" {text}".encode() for side in (a, b)
    ):
        return [], []
    return [
        list(zip((i for i, _ in t), accumulate(len(s) for _, s in t))) for t in (a, b)
    ]


def expected_alignment_groups(text):
    a, b = tokenize_with_offsets(text)
    shared_boundaries = {end for _, end in a} & {end for _, end in b}
    groups_by_side = []
    for tokens in (a, b):
        groups = [[]]
        for token, end in tokens:
            groups[-1].append(token)
            if end in shared_boundaries:
                groups.append([])
        groups_by_side.append(groups[:-1])
    return list(zip(*groups_by_side))


def summarize_alignments(docs):
    """Yield each document's ID, counts of tokens, groups and links, link scores, and digest."""
    doc_groups = [(i, expected_alignment_groups(text)) for i, text in docs]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = defaultdict(int)
    for (_, id_b), n in link_counts.items():
        max_counts[id_b] = max(max_counts[id_b], n)
    for i, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            i,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )


@given(
    st.sets(st.integers(1, 59)),
    st.sets(st.integers(1, 59)),
    st.sampled_from([1, 2, 3, 7, 200]),
)
def test_each_overlap_is_emitted_once_for_any_chunk_size(
    boundaries_a, boundaries_b, chunk_size
):
    ends_a = sorted(boundaries_a | {60})
    ends_b = sorted(boundaries_b | {60})
    expected = [
        (i, j, end_a == end_b)
        for i, (start_a, end_a) in enumerate(zip([0, *ends_a], ends_a))
        for j, (start_b, end_b) in enumerate(zip([0, *ends_b], ends_b))
        if max(start_a, start_b) < min(end_a, end_b)
    ]
    actual = merge_path.find_overlaps(np.array(ends_a), np.array(ends_b), chunk_size)
    assert list(zip(*actual)) == expected
    assert list(zip(*merge_path.find_group_ends(actual))) == [
        (i, j) for i, j, is_last in expected if is_last
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join), max_size=5)
)
def test_cached_word_encoding_matches_full_text_encoding(texts):
    for side, tokenizer in enumerate(cached_tokenizers()):
        actual = tokenizer.encode([f" {text}".encode() for text in texts])
        assert tokenizer.can_cut and actual.exact.all()
        assert actual.ids.tolist() == [
            i for text in texts for i, _ in tokenize_with_offsets(text)[side]
        ]


def test_alignments_and_scores_match_reference_including_edge_cases(spark):
    rng = random.Random(1)
    docs = [(i, prose(rng, 60)) for i in range(40)] + make_edge_case_texts()
    docs += [
        (50, "a ▁ is read as a space"),
        (51, "</s> <|endoftext|> <0x41>"),
        (52, " "),
    ]
    aligned = align_tokens(make_docs_df(spark, docs))
    sizes = map(F.size, ("ids_a", "ids_b", "group_sizes_b", "links"))
    scored = score_links(aligned, count_links(aligned))
    expected = list(summarize_alignments(docs))
    assert (50, 0, 0, 0, 0, 0, 0, "") in expected
    digest = summarize_alignment(F.struct(*aligned.columns))["groups_sha256"]
    assert_rows(
        scored.select("doc_id", *sizes, "n_best", "count_sum", digest), expected
    )


def test_overlap_indices_are_relative_to_each_document(spark):
    docs = [(1, "Tokenizers disagree 語"), (2, None), (3, "unsurprisingly often")]
    for row in align_tokens(make_docs_df(spark, docs, 1), with_overlaps=True).collect():
        ends = [[end for _, end in side] for side in tokenize_with_offsets(row.text)]
        byte_to_token = [
            np.searchsorted(side, range(max(side, default=0)), "right") for side in ends
        ]
        assert list(zip(row.overlaps_a, row.overlaps_b)) == sorted(
            set(zip(*byte_to_token))
        )


def test_invalid_utf8_produces_no_tokens(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert align_tokens(docs).first().ids_a == []


@pytest.mark.parametrize("counted, expected", [("true", (4, 9)), ("false", (0, 0))])
def test_tied_links_all_count_as_best_and_unseen_links_score_zero(
    spark, counted, expected
):
    links = [id_a << 32 | 7 for id_a in (1, 1, 2, 2, 3)]
    aligned = spark.createDataFrame([(links,), ([],), (None,)], "links array<bigint>")
    scored = score_links(aligned, count_links(aligned.filter(counted)))
    assert_rows(scored.drop("links"), [expected, (0, 0), (0, 0)])
