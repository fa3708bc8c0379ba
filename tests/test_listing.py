"""Tests for paginated directory listing on each store type, and for inventories that replace it."""

from collections import Counter
from hashlib import md5
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from termtally import open_corpus, open_tree, read_documents
from termtally.jobs.corpus import list_manifest, pack_corpus
from termtally.operators.reuse import create_literal_table
from termtally.sources import listing, trees
from termtally.sources.stores import MountedStore, Store, WebHdfsStore, create_store
from tests.comparing import assert_rows
from tests.fake_store import fake_name_node, make_fake_tree
from tests.samples import write_files

FILES = {
    **{f"t/A/{i}.txt": b"a\r\n%d" % i for i in range(25)},
    **{f"t/A/{i}/deep": b"misplaced" for i in range(12)},
    "t/A/_hidden": b"",
    "t/A.b/x": b"\xc3\xa9\n",
    "t/B c+d%20é/empty": b"",
    "u/01/\U0001f600": b"x",
}
DOCUMENTS = {
    path: text
    for path, text in FILES.items()
    if path.count("/") == 2 and "_" not in path
}
NAMING_SCHEMES = {
    "numbered": lambda i: f"story-{i:07d}.txt",
    "hashed": lambda i: md5(b"%d" % i).hexdigest(),
}


def read_contents(corpus):
    return corpus.read().selectExpr("file_path", "binary(content)")


@given(st.sets(st.text("ab9/é", min_size=1, max_size=6), min_size=2), st.booleans())
def test_split_keys_strictly_increase_within_remaining_range(keys, is_bounded):
    *listed_keys, upper_bound = sorted(keys)
    bounds = [
        listed_keys[-1],
        *listing.estimate_split_keys(listed_keys, upper_bound if is_bounded else None),
    ]
    bounds += [upper_bound] * is_bounded
    assert bounds == sorted(set(bounds))


@pytest.mark.parametrize("naming", NAMING_SCHEMES)
def test_large_remote_folder_listing_is_split_across_tasks(spark, monkeypatch, naming):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 100)
    paths = [f"t/big/{NAMING_SCHEMES[naming](i)}" for i in range(20_000)] + [
        "t/small/1"
    ]
    tree = make_fake_tree(spark, dict.fromkeys(paths, b"x"), page_size=50)
    index = open_corpus(spark, tree, ["t/big", "t/small", "t/missing"]).index
    assert_rows(index.select("file_path", "n_bytes"), [(path, 1) for path in paths])

    keys_per_task = Counter()
    for task, n_keys in tree.store.bucket.requests.value:
        keys_per_task[task] += n_keys
    assert None not in keys_per_task
    assert max(keys_per_task.values()) < len(
        paths
    ) / 3 and keys_per_task.total() < 2 * len(paths)


@pytest.mark.parametrize("pack_format", ["parquet", "sequence"])
def test_packs_corpus_from_paginated_listing(spark, tmp_path, monkeypatch, pack_format):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 4)
    pack_corpus(
        spark,
        make_fake_tree(spark, FILES, page_size=3),
        str(tmp_path),
        pack_format=pack_format,
    )
    assert_rows(
        read_contents(open_corpus(spark, f"{tmp_path}/current/documents")),
        DOCUMENTS.items(),
    )


def test_remote_tree_supports_recursive_listing_and_taxonomy_filter(spark, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 6)
    tree = make_fake_tree(spark, FILES, page_size=2)
    assert_rows(
        list_manifest(spark, tree).select("file_path"), [(path,) for path in FILES]
    )
    assert_rows(
        read_documents(spark, tree, taxonomy="u"), [("01/\U0001f600", "01", "x")]
    )


def test_tasks_paginate_hdfs_listing_via_webhdfs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 5)
    uri = Path(write_files(tmp_path / "my tree", FILES)).as_uri()
    tree = trees.Tree(
        spark, WebHdfsStore(uri, "http://unused?user.name=tester", fake_name_node)
    )
    classes = ["t/missing", *{path.rpartition("/")[0] for path in DOCUMENTS}]
    assert_rows(read_contents(open_corpus(spark, tree, classes)), DOCUMENTS.items())


def test_store_type_is_inferred_from_uri():
    assert create_store("file:/a", "http://web") == MountedStore("file:/a")
    assert create_store("hdfs://n/a", "http://web") == WebHdfsStore(
        "hdfs://n/a", "http://web"
    )
    assert create_store("hdfs://n/a") == Store("hdfs://n/a")


def test_generic_store_writes_paginated_hadoop_listing_to_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "ENTRIES_PER_PAGE", 16)
    store = Store(Path(write_files(tmp_path / "my tree", FILES)).as_uri())
    folders = create_literal_table(
        spark, [("t/A",), ("t/missing",)], "file_path string"
    )
    entries = listing.list_folders(store, folders)
    assert entries.count() == 38 and len(entries.inputFiles()) == 4
    assert_rows(
        read_contents(open_corpus(spark, trees.Tree(spark, store))), DOCUMENTS.items()
    )


def test_reads_tree_through_viewfs_mount_table(spark, tmp_path):
    target = Path(write_files(tmp_path, {"t/a/1": "x"})).as_uri()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.trees.link./corpus", target
    )
    assert_rows(
        read_contents(open_corpus(spark, "viewfs://trees/corpus")), [("t/a/1", b"x")]
    )


def test_inventory_replaces_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        trees, "list_folders", lambda *_: pytest.fail("a folder was listed")
    )
    root = write_files(tmp_path, FILES | {"t/A/newer-than-the-inventory": b""})
    ignored_paths = [None, "", "t/A/", "/elsewhere/t/A/1", "s3://other/t/A/1", "../t/1"]
    rows = [
        (path,)
        for path in [*FILES, *(f"{root}/{path}" for path in FILES), *ignored_paths]
    ]
    tree = open_tree(spark, root, create_literal_table(spark, rows, "file_path string"))
    assert_rows(
        list_manifest(spark, tree).select("file_path"), [(path,) for path in FILES]
    )
    assert_rows(read_contents(open_corpus(spark, tree)), DOCUMENTS.items())
    assert_rows(
        read_documents(spark, tree, ["A.b", "01"], "t"), [("A.b/x", "A.b", "é\n")]
    )


def test_stale_inventory_does_not_cause_silent_data_loss(spark, tmp_path):
    def open_with_inventory(path):
        inventory = create_literal_table(
            spark, [(path, 2)], "file_path string, n_bytes int"
        )
        return open_corpus(spark, open_tree(spark, root, inventory))

    root = write_files(tmp_path, {"t/a/grown": "x\ny\nz"})
    assert_rows(
        open_with_inventory("t/a/grown").lines().select("term"),
        [("x",), ("y",), ("z",)],
    )
    with pytest.raises(PythonException, match="FileNotFoundError"):
        open_with_inventory("t/a/gone").read().collect()
