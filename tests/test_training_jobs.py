"""Tests for training job validation, outputs and failure recovery."""

import pytest
from pyspark.sql import DataFrameWriter

from termtally import COMPAT, InputError, ModelError, OutputError, load_model
from termtally.jobs import training
from termtally.sources.models import CLASS_TOTALS, DOC_COUNTS, TERM_COUNTS
from tests.comparing import assert_rows
from tests.samples import table, write_files

FILES = {
    "A/1": "first\nz\n10-yr\nz\n",
    "A/2": 'first\n"q"\nnew york\n--\né\n',
    "A/empty": "",
    "A!/1": "first\nz",
    "ONE/1": "first\n",
    "en-US/1": "first\nz\n",
    "unnamed/1": "first\nz\n",
}
CLASSES = ["A", "A!", "ONE", "en-US", "missing"]
DOCS = [
    (1, "a", "x\ny\ny"),
    (2, "a", None),
    (3, "b", "x"),
    (4, None, "x\nz"),
    (5, "c", "x\nz"),
]


def read_part_files(directory) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


@pytest.fixture
def text_job(spark, tmp_path):
    input_dir = write_files(tmp_path / "train", FILES)
    output_dirs = [str(tmp_path / name) for name in ("one", "two", "three")]
    return lambda: training.train_text_model(spark, input_dir, *output_dirs, CLASSES)


def test_trains_text_model_from_class_directories(spark, text_job, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    text_job()
    assert read_part_files(tmp_path / "one") == "A\t3\nA!\t1\nONE\t1\n"
    assert (
        read_part_files(tmp_path / "two")
        == 'A!-z\t1\nA-"q"\t1\nA-10-yr\t1\nA-z\t2\nA-é\t1\n'
    )
    assert read_part_files(tmp_path / "three") == "A\t5\nA!\t1\n"
    assert_rows(
        spark.read.parquet(str(tmp_path / "two-quarantine")),
        [
            ("A", "new york", 1, "term"),
            ("A", "--", 1, "term"),
            ("en-US", None, 1, "label"),
            ("en-US", "z", 1, "label"),
        ],
    )


def test_text_training_fails_before_writing_if_output_dir_exists(text_job, tmp_path):
    (tmp_path / "three").mkdir()
    with pytest.raises(OutputError, match="three already exists"):
        text_job()
    assert not (tmp_path / "one").exists()


def test_failed_step_aborts_downstream_steps(text_job, tmp_path, monkeypatch):
    original_write_text = DataFrameWriter.text

    def fail_on_second_output(writer, path):
        if path.endswith("two"):
            raise OSError("disk full")
        original_write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", fail_on_second_output)
    with pytest.raises(OSError, match="disk full"):
        text_job()
    assert (tmp_path / "one/_SUCCESS").exists() and not (tmp_path / "three").exists()


@pytest.mark.parametrize("bad_id", [None, 4])
def test_null_or_duplicate_ids_are_rejected(spark, tmp_path, bad_id):
    docs_df = table(spark, "train_docs", [*DOCS, (bad_id, "a", "x")])
    with pytest.raises(InputError, match="null or repeated"):
        training.train_model(spark, docs_df, str(tmp_path))


def test_replacing_existing_model_requires_overwrite(spark, tmp_path):
    docs_df = table(spark, "train_docs", DOCS)
    model_path = str(tmp_path)
    training.train_model(spark, docs_df, model_path)
    with pytest.raises(OutputError):
        training.train_model(spark, docs_df, model_path, ["b"])
    model = training.train_model(spark, docs_df, model_path, ["b"], overwrite=True)
    assert_rows(model.class_stats, [("b", 1, 1, 1)])


def test_training_resumes_from_any_interrupted_step(spark, tmp_path, monkeypatch):
    def run_training(rows, **options):
        docs_df = table(spark, "train_docs", rows)
        return training.train_resumably(
            spark, docs_df, str(tmp_path), ["a", "b"], COMPAT, **options
        )

    steps = (DOC_COUNTS, TERM_COUNTS, CLASS_TOTALS)
    for step in steps:
        with pytest.raises(training.TrainingStopped):
            run_training(DOCS, stop_in=step)
        with pytest.raises(ModelError, match="no finished model"):
            load_model(spark, str(tmp_path))

    # Stub the reader with empty input to verify that the last step uses the saved term counts.
    monkeypatch.setattr(
        training, "read_documents", lambda *_, **__: table(spark, "train_docs", [])
    )
    for _ in range(2):
        assert_rows(run_training(DOCS).class_stats, [("a", 2, 2, 1), ("b", 1, 0, 0)])
    assert [len(list((tmp_path / step).iterdir())) for step in steps] == [2, 2, 2]

    with pytest.raises(OutputError, match="was started with"):
        training.train_resumably(
            spark, table(spark, "train_docs", DOCS), str(tmp_path), ["c"]
        )


def test_resume_rejects_different_input_table(spark, tmp_path):
    def run_training(rows, **options):
        docs_df = table(spark, "train_docs", rows)
        return training.train_resumably(spark, docs_df, str(tmp_path), **options)

    with pytest.raises(training.TrainingStopped):
        run_training([(1, "a", "x"), (2, "b", "y")], stop_in=TERM_COUNTS)
    with pytest.raises(OutputError, match="different data"):
        run_training([(1, "a", "x"), (2, "b", "z")])
    assert_rows(
        run_training([(2, "b", "y"), (1, "a", "x")]).term_counts,
        [("a", "x", 1), ("b", "y", 1)],
    )


def test_resume_rejects_modified_input_directory(spark, tmp_path):
    paths = write_files(tmp_path / "tree", {"a/1": "x"}), str(tmp_path / "model")
    with pytest.raises(training.TrainingStopped):
        training.train_resumably(spark, *paths, stop_in=TERM_COUNTS)
    write_files(tmp_path / "tree", {"a/1": "y"})
    with pytest.raises(OutputError, match="different data"):
        training.train_resumably(spark, *paths)
