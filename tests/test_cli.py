"""Tests for the command-line interface."""

import inspect

import pytest

from termtally import cli
from tests.samples import day_to_timestamp, write_files, write_rows


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_cli_arguments_match_job_signature(name):
    job, arguments = cli.COMMANDS[name]
    parameters = [
        cli.ARGUMENTS[argument].get("dest", argument.lstrip("-").replace("-", "_"))
        for argument in arguments.split()
    ]
    inspect.signature(job).bind("session", **dict.fromkeys(parameters))


def test_train_text_requires_five_arguments(capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["train-text", "in", "one", "two", "three"])
    assert exc_info.value.code == 2
    assert "usage" in capsys.readouterr().err


def test_unreadable_model_exits_with_code_one(spark, tmp_path, capsys):
    assert (
        cli.main(["classify", f"{tmp_path}/no-model", "docs", f"{tmp_path}/out"]) == 1
    )
    assert "cannot read the model file" in capsys.readouterr().err


def test_end_to_end_from_directory_tree_to_report_and_stream(spark, tmp_path, capsys):
    def run_cli(command):
        assert cli.main(command.replace("@", f"{tmp_path}/").split()) == 0
        return capsys.readouterr().out.replace(" ", "")

    files = {
        f"t/{label}/{i}": f"first\n{label}\n" for label in ("A", "a") for i in range(10)
    }
    write_files(tmp_path / "corpus", files)
    run_cli("inventory @corpus @list")
    split_output = run_cli(
        "split @corpus @split t/A t/a --as-files --inventory @list/current/files"
    )
    assert "|t|A|8|2|" in split_output
    run_cli(
        "train-text @split/current/files/train/t @model/job1 @model/job2 @model/job3 A a"
    )
    report = run_cli("evaluate @model @split/current/files/test/t @report")
    assert (
        "|actual|A|a|" in report
        and "|a|0|2|" in report
        and "|f1|1.0|1.0|1.0|" in report
    )

    write_rows(
        tmp_path / "inbox/1.parquet",
        "incoming_docs",
        [(1, "f", None, day_to_timestamp(0), "a")],
    )
    run_cli("pack-model @model @packed")
    run_cli("stream-classify @packed @inbox @stream")
    assert list(tmp_path.glob("stream/predictions/*/*/_FINISHED"))


def test_runs_query_by_name(spark, data_root, tmp_path):
    output_path = str(tmp_path / "priors")
    assert (
        cli.main(
            [
                "query",
                "class_priors",
                str(data_root / "sf0.001"),
                "--save-to",
                output_path,
            ]
        )
        == 0
    )
    assert sum(
        row.prior for row in spark.read.parquet(output_path).collect()
    ) == pytest.approx(1)
