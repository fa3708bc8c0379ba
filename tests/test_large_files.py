"""Tests for reading large files as byte ranges split across tasks."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termtally import COMPAT, DOCUMENTED, InputError, open_corpus, train, with_tokens
from termtally.jobs.training import train_model
from termtally.operators.counting import count_docs_and_terms
from termtally.sources import trees
from termtally.sources.corpus import read_documents
from tests.brute_force import split_lines
from tests.comparing import assert_rows
from tests.plans import get_partition_sizes
from tests.samples import EDGE_CASE_TERMS, table, write_files

CHUNK_BYTES = 64


@pytest.fixture
def files(monkeypatch):
    """Return sample files, including one with a CRLF across every chunk boundary and one with a
    line spanning many chunks.
    """
    monkeypatch.setattr(trees, "BYTES_PER_PIECE", CHUNK_BYTES)
    rng = random.Random(1)
    mixed_text = "".join(
        rng.choice(EDGE_CASE_TERMS) + rng.choice(["\n", "\r", "\r\n"])
        for _ in range(500)
    )
    return {
        "t/a/across": "x" + ("y" * (CHUNK_BYTES - 2) + "\r\n") * 200,
        "t/a/mixed": mixed_text,
        "t/b/one-line": "語" * 10 * CHUNK_BYTES,
        "t/b/exact": "z" * (CHUNK_BYTES - 1) + "\n",
        "t/b/empty": "",
    }


@settings(max_examples=500)
@given(
    st.text("ab\r\n", max_size=30).map(str.encode), st.integers(1, 9), st.integers(1, 4)
)
def test_byte_ranges_cover_each_line_exactly_once(content, chunk_bytes, probe_bytes):
    with patch.object(trees, "PROBE_BYTES", probe_bytes):
        starts = range(0, len(content), chunk_bytes)
        chunks = [
            trees.read_lines_in_range(pa.BufferReader(content), s, s + chunk_bytes)
            for s in starts
        ]
    assert b"".join(chunks) == content
    assert [
        line for chunk in chunks for line in chunk.splitlines()
    ] == content.splitlines()


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path, files):
    lines_df = open_corpus(spark, write_files(tmp_path, files)).lines()
    expected = [
        (path, line) for path, content in files.items() for line in split_lines(content)
    ]
    assert_rows(lines_df.select("file_path", "term"), expected)
    partition_sizes = get_partition_sizes(lines_df.filter("file_path = 't/a/across'"))
    assert len(partition_sizes) >= min(8, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("preset", [DOCUMENTED, COMPAT], ids=["documented", "compat"])
def test_training_on_chunks_matches_training_on_whole_documents(
    spark, tmp_path, files, preset
):
    root = write_files(tmp_path / "tree", files)
    rows = [
        (i, path.split("/")[1], content)
        for i, (path, content) in enumerate(files.items())
    ]
    expected = (
        train(with_tokens(table(spark, "train_docs", rows)), preset)
        .to_tally()
        .collect()
    )
    saved_model = train_model(
        spark, root, str(tmp_path / "model"), preset=preset, taxonomy="t"
    )
    assert_rows(saved_model.to_tally(), expected)
    chunks_df = with_tokens(read_documents(spark, root, taxonomy="t", in_pieces=True))
    assert_rows(count_docs_and_terms(preset.training_view(chunks_df)), expected)


def test_file_exceeding_row_size_limit_can_still_be_read_as_lines(
    spark, tmp_path, files, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_VALUE_BYTES", 2 * CHUNK_BYTES)
    corpus = open_corpus(spark, write_files(tmp_path, files))
    assert corpus.lines().count() == sum(
        len(split_lines(content)) for content in files.values()
    )
    with pytest.raises(InputError, match="too large for one row"):
        corpus.read()
