"""End-to-end tests for the classification, routing and evaluation jobs."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from termtally import COMPAT, Model, ModelError, OutputError, predict, scorer_for, train
from termtally.jobs import classification, evaluation
from termtally.jobs.text_models import import_text_models
from termtally.operators.reuse import create_literal_table
from termtally.sources.text_files import write_text_model
from tests.comparing import assert_rows
from tests.samples import documents, table, write_files

# Synthetic model with one intentionally malformed line.
TEXT_MODEL = {
    "job1": "A\t3\nB\t1\nC\t1\n",
    "job2": "A-a\t6\nB-b\t8\nbroken\nC-c-d\t8\n",
    "job3": "A\t6\nB\t8\nC\t8\n",
}


@pytest.fixture
def model_location(tmp_path):
    return write_files(tmp_path / "model", TEXT_MODEL)


def test_classification_writes_predictions_and_quarantine(
    spark, model_location, tmp_path
):
    docs = table(
        spark, "test_docs", [(1, None, "c\n"), (1, None, "c\n"), (2, None, "c-d")]
    )
    output_path = str(tmp_path / "out")
    with pytest.raises(ModelError, match="broken"):
        classification.classify_documents(
            spark, model_location, docs, output_path, strict=True
        )
    predictions = classification.classify_documents(
        spark, model_location, docs, output_path
    )
    assert_rows(predictions, [(1, "C", math.log(1 / 5)), (2, "A", math.log(3 / 5 / 9))])
    assert_rows(
        spark.read.parquet(f"{output_path}/v000001/quarantine"), [("job2", 3, "broken")]
    )


def test_malformed_model_lines_are_reported(spark, model_location, caplog):
    classification.open_model(spark, model_location)
    assert "1 malformed lines" in caplog.text


def test_counts_over_ten_digits_round_trip_through_text_format(spark, tmp_path):
    counts = [("big", None, 5), ("big", "x", 9), ("big", "y", 3 * 10**10)]
    counts += [("small", None, 5), ("small", "x", 2), ("small", "z", 50)]
    counts_df = create_literal_table(
        spark, counts, "label string, term string, n bigint"
    )
    write_text_model(counts_df, str(tmp_path / "ours"))
    reloaded_model = classification.open_model(
        spark, str(tmp_path / "ours"), strict=True
    ).model
    docs = documents(spark, [(1, None, "x"), (2, None, "y")])
    expected = predict(docs, Model.from_tally(counts_df, COMPAT)).collect()
    assert sorted(row.predicted for row in expected) == ["big", "small"]
    assert_rows(predict(docs, reloaded_model), expected)

    write_files(tmp_path / "theirs", {"job1": "A\t1\n", "job3": "A\t30000000000\n"})
    lines = import_text_models(spark, str(tmp_path), str(tmp_path / "_imported"))
    assert_rows(
        lines.filter("NOT ok").select("model_id", "file_name"), [("theirs", "job3")]
    )


@pytest.mark.parametrize("other", ["b\n", "a\na\n"])
def test_duplicate_id_with_conflicting_content_fails_job(
    spark, any_size, model_location, tmp_path, other
):
    docs = table(spark, "test_docs", [(7, None, "a\n"), (7, None, other)])
    with pytest.raises(SparkRuntimeException, match=r"different texts .* \{7\}"):
        classification.classify_documents(
            spark, model_location, docs, str(tmp_path / "out")
        )
    assert not list(tmp_path.rglob("_FINISHED"))


def test_classifies_folder_or_single_file(spark, model_location, tmp_path):
    folder = write_files(
        tmp_path / "in", {"one": "b\nb", "deep/er/two": "a", "_SUCCESS": ""}
    )

    def predict_labels(source):
        paths = model_location, source, str(tmp_path / "out")
        return classification.classify_documents(spark, *paths, overwrite=True).drop(
            "score"
        )

    assert_rows(predict_labels(folder), [("one", "B"), ("deep/er/two", "A")])
    assert_rows(predict_labels(f"{folder}/one"), [("one", "B")])


@pytest.mark.parametrize("packed", [False, True])
def test_evaluation_handles_missing_class_folder(
    spark, model_location, tmp_path, packed
):
    if packed:
        classification.pack_model(spark, model_location, str(tmp_path / "packed"))
        model_location = str(tmp_path / "packed")
    files = {
        "A/1": "a\n",
        "A/empty": "",
        "B/1": "b\n",
        "B/2": "a\n",
        "UNKNOWN/1": "a\n",
    }
    test_path = write_files(tmp_path / "test", files)
    report = evaluation.evaluate_saved_model(
        spark, model_location, test_path, str(tmp_path / "out")
    )
    nonzero_cells = {("A", "A"): 2, ("B", "A"): 1, ("B", "B"): 1}
    assert_rows(
        report.confusion,
        [(a, p, nonzero_cells.get((a, p), 0)) for a in "ABC" for p in "ABC"],
    )
    assert_rows(
        report.metrics.select("label", "recall"), [("A", 1.0), ("B", 0.5), ("C", None)]
    )
    assert_rows(report.macro, [(None, None, None)])


def test_evaluation_requires_candidate_class(spark, tmp_path):
    docs = table(spark, "train_docs", [(1, "a", ""), (2, None, "x")])
    with pytest.raises(ModelError, match="no class to predict"):
        evaluation.train_and_evaluate(spark, docs, docs, str(tmp_path))


def test_rerouting_does_not_duplicate_documents(spark, tmp_path):
    scorer = scorer_for(
        train(documents(spark, [(1, "01", "a a a"), (2, "1", "b b b")]))
    )
    docs = table(
        spark, "test_docs", [(1, None, "a\na\na"), (2, None, "b"), (3, None, None)]
    )

    def run_routing(min_confidence):
        routed_df = classification.route_documents(
            spark, scorer, docs, str(tmp_path), min_confidence
        )
        return routed_df.select("doc_id", "predicted", "route")

    assert_rows(
        run_routing(0.9), [(1, "01", "filed"), (2, "1", "review"), (3, "01", "review")]
    )
    assert_rows(
        run_routing(0.8), [(1, "01", "filed"), (2, "1", "filed"), (3, "01", "review")]
    )
    partition_paths = tmp_path.glob("v000002/documents/route=filed/*")
    assert sorted(path.name for path in partition_paths) == ["folder=01", "folder=1"]


def test_pipeline_resumes_after_interruption(spark, tmp_path, monkeypatch):
    files = {
        f"t/{label}/{i}": f"first\n{label}\n"
        for label in ("a b", "c")
        for i in range(5)
    }
    corpus_path = write_files(tmp_path / "corpus", files)
    output_path = tmp_path / "run"

    def run_pipeline(**options):
        return evaluation.corpus_to_metrics(
            spark, corpus_path, ["t/a b", "t/c"], str(output_path), **options
        )

    def raise_interrupted(*_):
        raise InterruptedError

    for step in ("train_into", "predict"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(evaluation, step, raise_interrupted)
            run_pipeline()
    for _ in range(2):
        metrics = run_pipeline().metrics.select("label", "n_train", "n_test", "f1")
        assert_rows(metrics, [("a b", 4, 1, 1.0), ("c", 4, 1, 1.0)])
    assert [
        len(list((output_path / step).iterdir())) for step in ("split", "model")
    ] == [1, 1]
    with pytest.raises(OutputError, match="was started with"):
        run_pipeline(seed=1)
    with pytest.raises(OutputError, match="different data or classes"):
        evaluation.corpus_to_metrics(spark, corpus_path, ["t/c"], str(output_path))

    paths = str(output_path / "model"), corpus_path, str(tmp_path / "again")
    with pytest.raises(ModelError, match="one per taxonomy"):
        evaluation.evaluate_saved_model(spark, *paths)
    report = evaluation.evaluate_saved_model(spark, *paths, taxonomy="t")
    assert_rows(report.metrics.select("label", "tp"), [("a b", 5), ("c", 5)])


def test_pipeline_does_not_resume_when_source_table_changes(spark, tmp_path):
    def run_pipeline(files):
        source_df = table(spark, "corpus_files", files)
        return evaluation.corpus_to_metrics(
            spark, source_df, ["t/a"], str(tmp_path)
        ).metrics

    files = [(f"t/a/{i}", "x\ny") for i in range(5)]
    assert_rows(run_pipeline(files), run_pipeline(files[::-1]).collect())
    with pytest.raises(OutputError, match="different data"):
        run_pipeline([*files[1:], ("t/a/0", "x\nz")])
