"""Tests that every operator handles empty input and extra columns with conflicting names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from termtally.llm.byte_cnn import fit
from termtally.llm.decontamination import decontaminate, find_leaks
from termtally.llm.html_extraction import extract_main_text
from termtally.llm.line_dedup import remove_repeated_lines
from termtally.llm.mixing import mix_sources
from termtally.llm.near_dedup import drop_near_duplicates, near_duplicates
from termtally.llm.quality_classifier import filter_by_quality, score_quality
from termtally.llm.quality_rules import filter_quality, judge_quality
from termtally.llm.secret_scan import find_secrets, redact_secrets
from termtally.llm.substring_dedup import remove_repeated_strings
from termtally.llm.token_alignment import align_tokens, count_links, score_links
from termtally.llm.token_files import read_token_files, write_token_files
from termtally.sources.storage import new_temp_path
from tests.comparing import assert_rows
from tests.llm.corpora import make_edge_case_texts, table

CONFLICTING_COLUMN_NAMES = (
    "rows row doc version values id key n salt _salt start end lines keys data bytes spans removed "
    "rate size cdf copy Score leaks kept leads digest sketch ids number host path n_words a.b "
    "links n_best"
).split()


def items(docs):
    return table(docs.sparkSession, "benchmark", [(1, make_edge_case_texts()[5][1])])


def token_round_trip(docs):
    path = new_temp_path(docs.sparkSession, "tokens")
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def aligned_and_scored(docs):
    aligned = align_tokens(docs)
    return score_links(aligned, count_links(aligned))


def with_html_columns(docs):
    return docs.withColumns(
        {"html": F.col("text"), "url": F.format_string("//h/%d", "doc_id")}
    )


ANNOTATING_OPERATORS = {
    "find_secrets": find_secrets,
    "redact_secrets": redact_secrets,
    "find_leaks": lambda docs: find_leaks(docs, items(docs)),
    "decontaminate": lambda docs: decontaminate(docs, items(docs)),
    "remove_repeated_lines": remove_repeated_lines,
    "remove_repeated_strings": remove_repeated_strings,
    "drop_near_duplicates": drop_near_duplicates,
    "mix_sources": mix_sources,
    "extract_main_text": lambda docs: extract_main_text(with_html_columns(docs)),
    "filter_quality": filter_quality,
    "align_tokens": aligned_and_scored,
    "score_quality": lambda docs: score_quality(docs, fit([], [])),
    "filter_by_quality": lambda docs: filter_by_quality(docs, fit([], [])),
}
OPERATORS = ANNOTATING_OPERATORS | {
    "near_duplicates": near_duplicates,
    "judge_quality": judge_quality,
    "token_files": token_round_trip,
}


def check(name, docs):
    operator = OPERATORS[name]
    baseline_df = operator(docs)
    empty_df = operator(docs.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect()

    wide_df = operator(
        docs.withColumns(
            {column: F.lit("theirs") for column in CONFLICTING_COLUMN_NAMES}
        )
    )
    assert_rows(wide_df.select(*baseline_df.columns), baseline_df.collect())
    if name in ANNOTATING_OPERATORS:
        passthrough_cols = [
            f"`{column}`"
            for column in CONFLICTING_COLUMN_NAMES
            if column.lower() not in baseline_df.columns
        ]
        assert set(wide_df.select(*passthrough_cols).first()) == {"theirs"}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run the checks concurrently, since on small tables they mostly wait for Spark."""
    docs = table(
        spark, "documents", [(*row, None, None, None) for row in make_edge_case_texts()]
    )
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name, docs) for name in OPERATORS}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_column_names(outcomes, name):
    outcomes[name].result()
