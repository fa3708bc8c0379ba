"""Exact round-trip tests for tokenization, entropy coding and the token file format."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from termtally import OutputError
from termtally.llm import tokenizing
from termtally.llm.rans import RansCodec, DamagedFrame, normalize_frequencies
from termtally.llm.token_files import read_token_files, write_token_files
from termtally.llm.vocabularies import read_vocabulary
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, prose, make_docs_df

FRAGMENTS = [
    *" \n\t\r\v.,'!1sAéßİΣ語\0\x1c\x85\xa0 　́​\U0001f600",
    *["  ", "word", "'ll", "x" * 15, "<|endoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    ids, counts = encoder.encode([text.encode() for text in texts])
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer_with_small_cache(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "CACHE_BITS", 6)
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 2000)
    tokenizer_json = read_vocabulary(file)
    encoder = tokenizing.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.can_cut

    @settings(deadline=None, database=None, max_examples=400)
    @given(TEXTS)
    def check(texts):
        assert_encoder_matches_tokenizer(encoder, tokenizer, texts)

    check()


def test_texts_are_not_split_for_context_dependent_tokenizer():
    tokenizer = Tokenizer.from_str(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = tokenizing.CachingEncoder(tokenizer.to_str())
    assert not encoder.can_cut
    assert_encoder_matches_tokenizer(encoder, tokenizer, ["One, two.\nThree", ""])


@pytest.mark.parametrize(
    "n, n_ids", [(0, 5), (1, 1), (511, 2), (513, 70_000), (200_001, 3000)]
)
def test_frames_round_trip_with_size_near_entropy_bound(n, n_ids):
    ids = np.random.default_rng(n).zipf(1.3, n) % n_ids
    counts = np.bincount(ids, minlength=n_ids)
    codec = RansCodec(normalize_frequencies(counts))
    frame = codec.encode(ids)
    assert np.array_equal(codec.decode(frame), ids)
    assert len(frame) <= 1.03 * -np.log2(counts[ids] / n).sum() / 8 + 32


def test_rare_id_stays_encodable_with_skewed_counts():
    codec = RansCodec(normalize_frequencies(np.array([10**15, 1, 0])))
    ids = np.array([1, 0, 1] * 400)
    assert np.array_equal(codec.decode(codec.encode(ids)), ids)
    with pytest.raises(ValueError, match="missing"):
        codec.encode(np.array([2]))


def test_decode_detects_corruption_and_wrong_frequency_table():
    ids = np.random.default_rng(1).integers(20, size=600)
    codec = RansCodec(normalize_frequencies(np.bincount(ids)))
    frame = codec.encode(ids)
    # Simulate corruption by truncating the frame or flipping a bit at each offset.
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 16]) + frame[offset + 1 :],
        ):
            with pytest.raises(DamagedFrame):
                codec.decode(corrupted)
    with pytest.raises(DamagedFrame, match="another frequency table"):
        RansCodec(normalize_frequencies(np.ones(20))).decode(frame)


@pytest.mark.parametrize("sort_by_id", [True, False])
def test_token_files_contain_all_rows_in_order(spark, tmp_path, configure, sort_by_id):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(read_vocabulary("word_bpe_49k.json"))
    rows = [
        *((i, prose(rng, i)) for i in rng.sample(range(150), 150)),
        *make_edge_case_texts(),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        make_docs_df(spark, rows), path, sort_by_id=sort_by_id, block_tokens=900
    )
    stored_df = read_token_files(spark, path)
    assert_rows(
        stored_df["doc_id", "ids"],
        [(i, [*reference_token_ids(tokenizer, t), 2]) for i, t in rows],
    )

    actual = stored_df.orderBy("start").collect()
    doc_ids = [i for i, _ in rows]
    expected_order = (
        sorted(doc_ids, key=lambda i: (i is None, i or 0)) if sort_by_id else doc_ids
    )
    assert [row.doc_id for row in actual] == expected_order
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    for row in actual:
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))


def test_write_rejects_existing_output_and_read_fails_on_corruption(spark, tmp_path):
    docs = make_docs_df(spark, [(1, "some words to damage")], 1)
    path = str(tmp_path / "tokens")
    write_token_files(docs, path)
    with pytest.raises(OutputError, match="already exists"):
        write_token_files(docs, path)

    # Simulate corruption by flipping a bit in the last byte of the frame.
    (file,) = tmp_path.glob("tokens/*/blocks/*.parquet")
    (block,) = pq.read_table(file).to_pylist()
    block["frame"] = block["frame"][:-1] + bytes([block["frame"][-1] ^ 1])
    pq.write_table(
        pa.Table.from_pylist([block], pq.read_schema(file)), file.with_stem("damaged")
    )
    with pytest.raises(PythonException, match="DamagedFrame"):
        read_token_files(spark, path).collect()
