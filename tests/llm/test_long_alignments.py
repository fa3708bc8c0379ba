"""Test that aligning long texts in sections gives the same result as full-text alignment."""

import hashlib
import random
import tracemalloc
from itertools import islice

import pytest

from termtally.llm import token_alignment
from termtally.llm.byte_tokens import load_tokenizer, sections
from termtally.llm.token_alignment import (
    GROUP_FIELDS,
    _align_batch,
    _align_sections,
    _GroupWriter,
    align_tokens,
)
from termtally.llm.vocabularies import read_bytes
from tests.llm.corpora import make_docs_df

# The test texts are synthetic, built from fragments that tokenizers handle differently.
FRAGMENTS = [
    *" \n\t.,'",
    "  ",
    "s",
    "word",
    "Straße",
    "12",
    "語",
    "\N{NO-BREAK SPACE}",
    "</s>",
    "🙂",
]
NON_ROUND_TRIP_TEXT = (
    "a few words " * 20 + "\N{LOWER ONE EIGHTH BLOCK}" + " and some more" * 20
)


@pytest.fixture(scope="module")
def tokenizers():
    files = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return [load_tokenizer(file, read_bytes(file)) for file in files]


def make_mixed_texts(n_texts):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(120))) for _ in range(n_texts)
    ]
    return [*texts, "", "x" * 500, "x" * 500 + " y z" * 30, NON_ROUND_TRIP_TEXT]


@pytest.mark.parametrize("n_bytes", [1, 40])
def test_sectioned_alignment_matches_full_text_alignment(tokenizers, n_bytes):
    for text in map(str.encode, make_mixed_texts(40)):
        assert b"".join(sections(text, n_bytes, *tokenizers)) == text
        expected = _align_batch([text], *tokenizers, True)
        assert _align_sections(text, n_bytes, *tokenizers, True) == expected


def test_only_unsplittable_span_exceeds_section_size(tokenizers):
    text = b" word" * 100 + b" " + b"x" * 300 + b" word" * 100
    assert sum(len(section) > 64 for section in sections(text, 64, *tokenizers)) == 1


def test_peak_memory_is_proportional_to_output_size(tokenizers):
    text = b" the same few words, over and over." * 30_000
    tracemalloc.start()
    try:
        aligned = _align_sections(text, 1 << 15, *tokenizers, False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.6 * sum(column.nbytes for column in aligned.values())


@pytest.mark.parametrize("n_groups", [1, 7, 10_000])
def test_digests_are_independent_of_group_batch_size(tokenizers, monkeypatch, n_groups):
    def format_groups(ids, sizes):
        id_iter = iter(ids)
        return [",".join(map(str, islice(id_iter, size))) for size in sizes]

    def compute_digest(ids_a, ids_b, sizes_a, sizes_b):
        text = ";".join(
            map(
                "|".join,
                zip(format_groups(ids_a, sizes_a), format_groups(ids_b, sizes_b)),
            )
        )
        return text and hashlib.sha256(text.encode()).hexdigest()

    monkeypatch.setattr(token_alignment, "GROUPS_AT_ONCE", n_groups)
    aligned = _align_batch(
        [text.encode() for text in make_mixed_texts(20)], *tokenizers, False
    )
    columns = [aligned[name] for name in GROUP_FIELDS]
    expected = list(map(compute_digest, *(column.to_pylist() for column in columns)))
    assert _GroupWriter().digests(*columns) == expected


def test_aligns_long_and_short_texts_in_same_batch(spark):
    docs_df = make_docs_df(
        spark, list(enumerate([*make_mixed_texts(10), None]))
    ).coalesce(1)
    sectioned_df = align_tokens(docs_df, with_overlaps=True, section_bytes=64)
    assert sorted(sectioned_df.collect()) == sorted(
        align_tokens(docs_df, with_overlaps=True).collect()
    )
