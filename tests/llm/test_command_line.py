"""Test chained CLI commands, where each reads the output of the previous one."""

from termtally.llm.__main__ import main
from termtally.llm.token_files import read_token_files
from tests.comparing import assert_rows
from tests.llm.corpora import make_docs_df


def test_commands_chain_and_do_not_overwrite_output(spark, tmp_path, capsys):
    raw_dir, clean_dir, tokens_dir = (
        str(tmp_path / name) for name in ("raw", "clean", "tokens")
    )
    make_docs_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")]).write.parquet(raw_dir)
    assert (
        main(["dedup-lines", raw_dir, clean_dir])
        == main(["write-tokens", clean_dir, tokens_dir])
        == 0
    )
    assert_rows(
        read_token_files(spark, tokens_dir).select("doc_id", "n_tokens"),
        [(1, 4), (2, 2)],
    )
    assert main(["dedup-lines", raw_dir, clean_dir]) == 1
    assert "already exists" in capsys.readouterr().err
