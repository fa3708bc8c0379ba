"""Test the built-in queries and the corpus pipeline on the sample tables."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termtally.llm import queries, queries_sql
from termtally.llm.frames import store
from termtally.llm.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import make_edge_case_texts, table
from tests.llm.test_near_dedup import brute_force_near_duplicates
from tests.llm.test_quality_rules import expected_quality_counts
from tests.llm.test_secret_scan import known_secrets
from tests.llm.test_substring_dedup import brute_force_substring_dedup
from tests.llm.test_token_alignment import summarize_alignments


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read_rows(folder, name, *columns):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [tuple(map(row.get, columns)) for row in rows]


def find_contaminated_ids(folder, docs):
    items = [text for text, in read_rows(folder, "benchmark", "text")]
    return {i for i, text in docs if any(item in text for item in items)}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_dedup, queries_sql.NEAR_DEDUP_SQL),
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
    ],
    ids=["near_dedup", "line_dedup"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize("query", [queries.line_dedup, queries.source_mix])
def test_query_plan_has_no_python_operators(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)


def test_secret_scan_reports_spans_and_digests(spark, data_root):
    rows = queries.secret_scan(spark, str(data_root / "sf0.01")).collect()
    texts = dict(read_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    assert any(row.n_assign and row.n_hex for row in rows)
    for row in rows:
        base_spans = [
            "{}:{}:{}".format(*secret) for secret in known_secrets(texts[row.doc_id])
        ]
        assert base_spans == re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex", "random"):
            assert row[f"n_{kind}"] == len(re.findall(rf"{kind}:\d+:\d+", row.spans))


def test_benchmark_leaks_include_every_verbatim_item(spark, folder):
    contaminated_rows = (
        queries.benchmark_leaks(spark, folder).where("contaminated").collect()
    )
    docs = read_rows(folder, "documents", "doc_id", "text")
    assert (
        set()
        < find_contaminated_ids(folder, docs)
        <= {row.doc_id for row in contaminated_rows}
    )
    assert len(contaminated_rows) < 0.1 * len(docs)


def test_substring_dedup_hashes_remaining_text(spark, folder):
    expected = brute_force_substring_dedup(
        read_rows(folder, "documents", "doc_id", "text"), 50
    )
    digests = [
        (*row, hashlib.sha256(remaining).hexdigest()) for *row, remaining in expected
    ]
    assert_rows(queries.substring_dedup(spark, folder), digests)


def test_token_files_are_contiguous_by_id(spark, folder):
    rows = queries.token_files(spark, folder).orderBy("doc_id").collect()
    assert [(row.doc_id,) for row in rows] == sorted(
        read_rows(folder, "documents", "doc_id")
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_main_text_matches_article_content(spark, folder):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    expected = [
        (i, extract_article(page))
        for i, page in read_rows(folder, "pages", "page_id", "html")
    ]
    assert_rows(queries.main_text(spark, folder).select("page_id", "text"), expected)


def test_quality_rules_drop_low_quality_and_keep_clean_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    result_df = queries.quality_rules(spark, folder)
    docs = read_rows(folder, "documents", "doc_id", "text")
    assert_rows(
        result_df.drop("kept", "outliers"),
        [(i, *expected_quality_counts(text)) for i, text in docs],
    )
    labeled_df = result_df.where("NOT base_failed").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    keep_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_quality_scores_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels = dict(read_rows(folder, "labels", "doc_id", "quality"))
    for label, min_recall in ((0, 0.95), (1, 0.99)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_token_alignment_matches_reference_libraries(spark, folder):
    expected = summarize_alignments(read_rows(folder, "documents", "doc_id", "text"))
    assert_rows(queries.token_alignment(spark, folder), expected)


def run_pipeline_stages(spark, docs_df, folder):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], folder)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_pipeline_stage_takes_effect(spark, folder):
    outputs = run_pipeline_stages(spark, read_table(spark, folder, "documents"), folder)
    raw, filtered, deduped, clean, mixed, tokens = (
        [row[:2] for row in rows] for rows in outputs
    )
    assert set(raw) > set(filtered) > set(deduped) > set(clean) > set(mixed)
    assert dict(deduped).keys() == {
        i for i, *_, is_kept in brute_force_near_duplicates(filtered, 5) if is_kept
    }
    assert not find_contaminated_ids(folder, clean) and len(set(mixed)) < len(mixed)
    ids = sorted(i for i, _ in mixed)
    assert sorted(i for i, _ in tokens) == ids
    output_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ]
    assert output_ids != sorted(output_ids) == ids


def test_pipeline_handles_edge_cases_and_empty_input(spark, folder):
    docs_df = table(
        spark, "documents", [(*row, None, None, None) for row in make_edge_case_texts()]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("theirs") for name in ("score", "leaks", "copy", "row")}
    )
    raw, *intermediate, tokens = run_pipeline_stages(spark, docs_df, folder)
    assert all(set(rows) <= set(raw) for rows in intermediate) and len(tokens) == len(
        intermediate[-1]
    )
    assert not any(run_pipeline_stages(spark, docs_df.limit(0), folder))
