"""Tests for skew handling, bounded resource use and the physical plans of the main queries."""

from functools import partial

import pytest

from termtally import predict, select_classes, stratified_split, train, with_tokens
from termtally.operators import counting, discovery, joins
from termtally.operators.ranking import index_labels
from termtally.operators.reuse import is_literal, pin
from termtally.operators.splitting import nested_shares
from termtally.plans.corpus import scan_manifest
from termtally.plans.evaluation import corpus_to_metrics
from termtally.sources.corpus import build_label_table
from termtally.sources.tables import read_table
from tests.comparing import assert_rows
from tests.plans import (
    count_jobs,
    get_physical_plan,
    get_node_types_with_column,
    get_partition_sizes,
)
from tests.samples import EDGE_CASE_TERMS, documents, stories


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def test_class_table_broadcast_depends_on_bytes_not_row_count(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    classes = spark.range(25_000).selectExpr("string(id) AS label")
    assert "hashpartitioning" not in get_physical_plan(
        joins.join_classes(classes.alias("rows"), classes)
    )


@pytest.mark.parametrize("summary", [pin, index_labels])
def test_large_summary_scans_input_once(spark, summary):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(25_000).mapInArrow(count_rows, "id bigint")
    result_df = summary(df.selectExpr("string(id) AS label").distinct())
    assert not is_literal(result_df) and result_df.count() == rows_read.value == 25_000


def test_join_spreads_skewed_class_across_partitions(spark, any_size, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(0, 3200, 1, 32).selectExpr(
        "if(id < 3000, 'big', 'unlisted') AS label"
    )
    joined_df = joins.join_classes(
        skewed_df, build_label_table(spark, ["big", "small"]).distinct()
    )
    sizes = get_partition_sizes(joined_df)
    assert sum(sizes) == 3000 and max(sizes) <= 1000


def test_cross_join_classes_handles_multiple_pages(spark, monkeypatch):
    monkeypatch.setattr(joins, "LABELS_PER_PAGE", 3)
    pairs = joins.cross_join_classes(
        spark.range(4), build_label_table(spark, EDGE_CASE_TERMS)
    )
    assert_rows(pairs, [(i, label) for i in range(4) for label in EDGE_CASE_TERMS])


def test_labels_are_indexed_in_byte_order(spark, any_size, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    indexed = enumerate(sorted(EDGE_CASE_TERMS, key=str.encode))
    assert_rows(
        index_labels(build_label_table(spark, EDGE_CASE_TERMS)),
        [(label, i) for i, label in indexed],
    )


def test_counting_shuffles_once_after_partial_aggregation(spark, sample):
    plan = get_physical_plan(
        counting.count_docs_and_terms(
            with_tokens(read_table(spark, sample, "train_docs"))
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count") < plan.index("Generate")
    assert "PushedFilters: [IsNotNull(label)]" in plan


def test_scoring_tokenizes_once_and_shuffles_only_document_sums(spark, sample):
    docs = with_tokens(read_table(spark, sample, "train_docs"))
    plan = get_physical_plan(predict(docs, train(docs)))
    assert plan.count("split(") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_sum")
    assert "Python" not in plan


def test_skewed_unseen_term_avoids_sort_merge_join(spark, sample, configure):
    configure({joins.BROADCAST_SETTING: 10_000})
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS doc_id", "array('unheard') AS tokens"
    )
    model = train(with_tokens(read_table(spark, sample, "train_docs")))
    prediction_counts = predict(skewed_df, model).groupBy("predicted").count()
    assert [row["count"] for row in prediction_counts.collect()] == [20_000]
    assert "SortMergeJoin" not in get_physical_plan(prediction_counts)


@pytest.mark.parametrize(
    "draw", [stratified_split, partial(nested_shares, percents=[5, 50])]
)
def test_splitting_does_not_shuffle_documents(spark, sample, configure, draw):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(draw(read_table(spark, sample, "train_docs")))
    assert "hashpartitioning" not in plan and "Window" not in plan


def test_manifest_and_doc_counts_prune_content_column(spark, sample):
    doc_counts = counting.count_docs_per_class(
        with_tokens(read_table(spark, sample, "train_docs"))
    )
    assert "content" not in get_physical_plan(doc_counts) + get_physical_plan(
        scan_manifest(spark, sample)
    )


def test_end_to_end_job_count_is_bounded(spark, sample):
    assert count_jobs(spark, lambda: corpus_to_metrics(spark, sample).collect()) < 40


def test_small_class_filter_is_pushed_down(spark, sample):
    filtered_df = select_classes(
        read_table(spark, sample, "train_docs"), build_label_table(spark, ["a", "b"])
    )
    assert "PushedFilters: [In(label, [a,b])]" in get_physical_plan(filtered_df)


def test_discovery_never_shuffles_tokens(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.enabled": False})
    original_observed = discovery.observed
    step_nodes = []

    def spy_observed(df, *args, **metrics):
        step_nodes.append(get_node_types_with_column(df, "tokens"))
        return original_observed(df, *args, **metrics)

    monkeypatch.setattr(discovery, "observed", spy_observed)
    docs = documents(spark, stories(1, ["a", "b"], 40))
    assert discovery.discover_classes(docs, n_clusters=2, max_passes=2).count() == 40
    assert len(step_nodes) == 4 and all(
        nodes and "Exchange" not in nodes for nodes in step_nodes
    )
