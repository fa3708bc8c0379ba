"""Tests for versioned outputs, model persistence and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from termtally import (
    COMPAT,
    ModelError,
    OutputError,
    load_model,
    predict,
    save_model,
    train,
)
from termtally.sources import storage
from termtally.sources.outputs import VersionedOutput, resolve_version_path
from tests.comparing import assert_rows
from tests.samples import EDGE_CASE_LABELS, documents, stories, write_files


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with output.publish() as first_version:
        pass
    with pytest.raises(RuntimeError), output.publish(overwrite=True):
        raise RuntimeError
    assert output.current() == first_version

    with output.publish(overwrite=True) as third_version:
        pass
    assert (
        resolve_version_path(spark, f"{tmp_path}/current/rows")
        == f"{third_version}/rows"
    )
    assert storage.exists(spark, first_version)


def test_failed_first_publish_does_not_block_retry(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(RuntimeError), output.publish():
        raise RuntimeError
    with pytest.raises(OutputError, match="no finished"):
        output.current()
    with output.publish() as version:
        pass
    assert output.current() == version


def test_unrelated_files_require_overwrite_and_are_preserved(spark, tmp_path):
    output = VersionedOutput(spark, write_files(tmp_path, {"notes.txt": "keep"}))
    with pytest.raises(OutputError, match="already exists"), output.publish():
        pass
    with output.publish(overwrite=True):
        pass
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_model_round_trip_preserves_labels_terms_and_preset(spark, tmp_path):
    docs = documents(
        spark, [*stories(1, [*EDGE_CASE_LABELS, ""], 80), (99, "silent", [])]
    )
    model = train(docs, COMPAT)
    save_model(model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.preset == COMPAT
    assert_rows(loaded.term_counts, model.term_counts.collect())
    assert_rows(loaded.class_stats, model.class_stats.collect())
    assert_rows(predict(docs, loaded), predict(docs, model).collect())

    with pytest.raises(OutputError):
        save_model(model, str(tmp_path))
    with pytest.raises(ModelError):
        load_model(spark, str(tmp_path / "elsewhere"))


def make_fake_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={storage.CHECKPOINT_SETTING: checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert storage.new_temp_path(session, "x").startswith("hdfs:///shared/x-")
    assert recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_fake_session(master, None)[0])


def test_scratch_folder_cleanup_preserves_siblings(spark):
    sibling = storage.new_temp_path(spark, "work")
    storage.make_folder(spark, sibling)
    with pytest.raises(InterruptedError), storage.scratch_folder(
        spark, "work"
    ) as folder:
        storage.create_file(spark, f"{folder}/part")
        raise InterruptedError
    assert not storage.exists(spark, folder) and storage.exists(spark, sibling)
