"""Tests for reading, splitting and packing directory trees on disk."""

import logging
import threading
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from termtally import InputError, OutputError, open_corpus, read_documents
from termtally.jobs.corpus import (
    list_manifest,
    pack_corpus,
    split_corpus,
    unpack_corpus,
)
from termtally.sources import listing, trees
from termtally.sources.stores import MountedStore
from tests.comparing import assert_rows
from tests.samples import table, write_files

DOCUMENTS = {
    **{f"region/A/{i}.txt": f"a\r\n{i}" for i in range(20)},
    **{f"sector/{label}/{i}": "x\n" for label in ("01", "1") for i in range(5)},
    "region/B c+d%20é/empty": "",
    "region/B c+d%20é/odd:[name]*.gz": "﻿é\r\n\n",
}
OTHER_FILES = {
    "region/A/_hidden": "hidden",
    "region/.staging/a": "hidden",
    "region/A/old/deep": "misplaced",
    "region/shallow": "misplaced",
}
CLASSES = ["region/A", "region/A", "region/missing", "sector/01", "sector/1"]


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("corpus") / "my tree+é", DOCUMENTS | OTHER_FILES
    )


def test_manifest_lists_all_files_with_status(spark, tree):
    manifest_df = list_manifest(spark, tree, CLASSES)
    document_rows = [(path, "document", "c+d" not in path) for path in DOCUMENTS]
    other_rows = [(path, status, None) for path, status in OTHER_FILES.items()]
    assert_rows(
        manifest_df.select("file_path", "status", "listed"), document_rows + other_rows
    )


def test_reads_class_directories_and_skips_missing_ones(spark, tree):
    docs = read_documents(
        spark, tree, ["01", "missing", "../region/A"], taxonomy="sector"
    )
    assert_rows(docs, [(f"01/{i}", "01", "x\n") for i in range(5)])


def test_unlisted_directories_are_not_opened(spark, tmp_path):
    write_files(tmp_path, {"t/good/a": "x", "t/bad/a": "x"})
    (tmp_path / "t/bad/broken").symlink_to(tmp_path / "nowhere")
    assert open_corpus(spark, str(tmp_path), ["t/good"]).read().count() == 1


def test_missing_corpus_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        open_corpus(spark, str(tmp_path / "nothing"))


@pytest.mark.parametrize("pack_format", ["parquet", "sequence"])
def test_pack_unpack_round_trip_preserves_bytes(spark, tmp_path, pack_format):
    files = {path: text.encode() for path, text in DOCUMENTS.items()} | {
        "t/l/raw": b"\xff\x00\xe9"
    }
    source = write_files(tmp_path / "tree", files | OTHER_FILES)
    pack_path = str(tmp_path / "pack")
    packed_df = pack_corpus(spark, source, pack_path, pack_format=pack_format)
    assert_rows(
        packed_df.select("file_path", "n_bytes"),
        [(p, len(b)) for p, b in files.items()],
    )
    assert len(list(tmp_path.glob("pack/v000001/documents/part-*"))) == 1

    unpack_dir = tmp_path / "copy"
    assert unpack_corpus(
        spark, f"{pack_path}/current/documents", str(unpack_dir)
    ) == len(files)
    written = {
        str(p.relative_to(unpack_dir)): p.read_bytes()
        for p in unpack_dir.rglob("*")
        if p.is_file()
    }
    assert written == files

    with pytest.raises(OutputError, match="already exists"):
        pack_corpus(spark, source, pack_path)
    pack_corpus(
        spark,
        source,
        pack_path,
        bytes_per_file=50,
        overwrite=True,
        pack_format=pack_format,
    )
    assert len(list(tmp_path.glob("pack/v000002/documents/part-*"))) == 3


def test_supports_external_and_empty_sequence_files(spark, tree, tmp_path):
    external_path = str(tmp_path / "theirs")
    records = spark.sparkContext.parallelize([("t/a/1", "é\r\n"), ("t/b/2", "")], 2)
    records.saveAsSequenceFile(external_path)
    docs = read_documents(spark, external_path).select("doc_id", "label", "content")
    assert_rows(docs, [("t/a/1", "a", "é\r\n"), ("t/b/2", "b", "")])
    empty_df = pack_corpus(
        spark, tree, str(tmp_path / "empty"), ["no/class"], pack_format="sequence"
    )
    assert empty_df.isEmpty()


def test_large_directory_listing_is_paginated_without_file_sizes(tree, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 8)
    store = MountedStore(Path(tree).as_uri())
    pages = list(
        listing._list_task(store, [pa.record_batch({"file_path": ["region/A"]})])
    )
    assert [page.num_rows for page in pages] == [
        page["n_bytes"].null_count for page in pages
    ]
    assert [page.num_rows for page in pages] == [8, 8, 6]


def test_read_task_opens_files_concurrently():
    open_barrier = threading.Barrier(4, timeout=20)

    class BlockingStore:
        def connect(self):
            return self, "r"

        def open_input_file(self, path):
            open_barrier.wait()
            return pa.BufferReader(path.encode())

    files = [
        {"file_path": name, "n_bytes": 3, "_start": 0, "_end": None} for name in "abcd"
    ]
    (batch,) = trees._read_task(BlockingStore(), [pa.RecordBatch.from_pylist(files)])
    assert batch["content"].to_pylist() == [b"r/a", b"r/b", b"r/c", b"r/d"]


def test_packing_single_class_preserves_read_parallelism(spark, tmp_path, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = spark.sparkContext.accumulator(0)
    files = {f"t/only/{i}": "x" * 100 for i in range(4 * n_cores)}
    original_read_task = trees._read_task

    def read_task_spy(store, batches):
        n_tasks.add(int(TaskContext.get().partitionId() >= 2 * n_cores))
        return original_read_task(store, batches)

    monkeypatch.setattr(trees, "_read_task", read_task_spy)
    monkeypatch.setattr(trees, "BYTES_PER_TASK", 100 + trees.OPEN_COST_BYTES)
    source = write_files(tmp_path / "tree", files)
    packed_df = pack_corpus(spark, source, str(tmp_path / "pack"), bytes_per_file=400)
    assert len(packed_df.inputFiles()) <= n_cores + 1 and n_tasks.value == 2 * n_cores


def test_incomplete_pack_is_not_published(spark, tree, tmp_path, monkeypatch):
    original_read = trees.Tree.read
    monkeypatch.setattr(
        trees.Tree, "read", lambda *args: original_read(*args).filter("n_bytes > 0")
    )
    with pytest.raises(OutputError, match="but packed"):
        pack_corpus(spark, tree, str(tmp_path))
    assert not list(tmp_path.rglob("_FINISHED"))


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the tree"):
        trees.write_tree(
            table(spark, "corpus_files", [("../escape", "x")]), str(tmp_path / "t")
        )


def test_split_matches_for_directory_and_dataframe_inputs(
    spark, tree, tmp_path, caplog
):
    output = str(tmp_path / "split")
    with caplog.at_level(logging.WARNING):
        split = split_corpus(spark, tree, CLASSES, output, as_files=True)
    assert "region/missing has no documents" in caplog.text
    assert_rows(split.empty_classes, [("region", "missing")])
    train_counts = split.documents.filter("split = 'train'").groupBy("label").count()
    assert_rows(train_counts, [("A", 16), ("01", 4), ("1", 4)])
    assert len(list((tmp_path / "split/v000001/files/test/region/A").iterdir())) == 4

    test_docs = read_documents(
        spark, f"{output}/current/documents/split=test", taxonomy="sector"
    )
    assert_rows(test_docs.select("label"), [("01",), ("1",)])

    files_df = table(
        spark, "corpus_files", list((DOCUMENTS | OTHER_FILES).items())[::-1]
    )
    table_split = split_corpus(spark, files_df, CLASSES, str(tmp_path / "other"))
    assert_rows(table_split.documents, split.documents.collect())


def test_overwrite_fully_replaces_previous_split(spark, tree, tmp_path):
    first_rows = split_corpus(
        spark, tree, ["region/A"], str(tmp_path)
    ).documents.collect()
    with pytest.raises(OutputError, match="already exists"):
        split_corpus(spark, tree, ["region/A"], str(tmp_path), seed=1)
    second_split = split_corpus(
        spark, tree, ["region/A"], str(tmp_path), seed=1, overwrite=True
    )
    second_rows = second_split.documents.collect()
    assert set(second_rows) != set(first_rows)
    assert sorted(row.file_path for row in second_rows) == sorted(
        row.file_path for row in first_rows
    )
