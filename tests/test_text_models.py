"""Tests for loading, importing, auditing and merging text-format models."""

import pytest

from termtally import ModelError, OutputError
from termtally.functions.model_text import WIDE_MAX_DIGITS
from termtally.jobs import text_models
from termtally.jobs.classification import open_model
from termtally.sources.text_files import read_model_lines
from tests.comparing import assert_rows
from tests.samples import write_files

# Synthetic test data; the second model is intentionally malformed.
MODELS = {
    "good one+/job1": "A\t2\n",
    "good one+/job2/part-0": "A-co-op\t9000000000\n",
    "good one+/job2/part-1": "A-x  1\r\n",
    "good one+/job3": "A\t9000000001\n",
    "damaged/job1": "A\t1\nB\tmany\n",
    "damaged/job2": "A-co-op\t1\nA-co-op\t9000000000\nA-none\t0\n",
}


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("models"), MODELS)


def test_line_numbers_are_consecutive_across_part_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [f"A-t{i}\t{i}" for i in range(1, 200)]
    parts = {
        "job2/part-0": "\n".join(lines[:50]),
        "job2/part-1": "\r\n".join(lines[50:]),
    }
    model_path = write_files(
        tmp_path, {"job1": "A\t1\n", "job3": "", "job2/_SUCCESS": "", **parts}
    )
    expected = [("job2", i, line) for i, line in enumerate(lines, 1)]
    assert_rows(read_model_lines(spark, model_path), [("job1", 1, "A\t1"), *expected])


def test_duplicate_keys_keep_last_line_in_unsorted_file(spark, tmp_path):
    files = {"job1": "A\t1\nA\t4\n", "job2": "A-0-8\t1\nA-0\t26\n", "job3": ""}
    model = open_model(spark, write_files(tmp_path, files)).model
    assert_rows(model.scoring_counts(), [("A", "0", 26)])
    assert_rows(model.class_stats, [("A", 4, 0, 1)])


def test_open_model_raises_on_missing_or_incomplete_file(spark, models, tmp_path):
    with pytest.raises(ModelError, match="cannot read .*job3"):
        open_model(spark, f"{models}/damaged")
    files = {"job1": "A\t1\n", "job2/_temporary/0": "", "job3": ""}
    with pytest.raises(ModelError, match="never finished"):
        open_model(spark, write_files(tmp_path, files))


def test_import_quarantines_malformed_lines_or_raises_in_strict_mode(
    spark, models, tmp_path
):
    with pytest.raises(ModelError, match="many"):
        text_models.import_text_models(spark, models, str(tmp_path), strict=True)
    assert text_models.import_text_models(spark, models, str(tmp_path)).count() == 9
    quarantine_df = spark.read.parquet(f"{tmp_path}/v000001/quarantine")
    assert_rows(quarantine_df, [("damaged", "job1", 2, "B\tmany")])
    totals_df = spark.read.parquet(f"{tmp_path}/v000001/token_totals")
    assert_rows(totals_df, [("good one+", "job3", 1, "A", 9000000001)])


def test_audit_reports_consistency_and_malformed_line_counts(spark, models, tmp_path):
    assert_rows(
        text_models.audit_text_models(spark, models, str(tmp_path)),
        [
            ("good one+", "A", 2, 9000000001, 9000000001, 2, 0, True),
            ("damaged", "A", 1, None, 9000000000, 2, 1, False),
        ],
    )
    malformed_df = spark.read.parquet(f"{tmp_path}/v000001/malformed")
    assert_rows(malformed_df, [("good one+", 4, 0), ("damaged", 5, 1)])


def test_audit_handles_single_incomplete_model(spark, models, tmp_path):
    audit_df = text_models.audit_text_models(spark, f"{models}/damaged", str(tmp_path))
    assert_rows(
        audit_df.select("label", "stated_tokens", "consistent"), [("A", None, False)]
    )


def test_merged_model_can_be_reloaded(spark, models, tmp_path):
    assert_rows(
        text_models.merge_text_models(spark, models, str(tmp_path)),
        [
            ("job1", "A", 3),
            ("job2", "A-co-op", 18000000000),
            ("job2", "A-x", 1),
            ("job3", "A", 18000000001),
        ],
    )
    merged = open_model(
        spark, f"{tmp_path}/current", strict=True, max_digits=WIDE_MAX_DIGITS
    )
    assert_rows(merged.model.class_stats, [("A", 3, 18000000001, 2)])
    with pytest.raises(OutputError):
        text_models.merge_text_models(spark, models, str(tmp_path))
