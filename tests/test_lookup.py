"""Tests for lookup and salted join results and shuffles, under and over the broadcast budget."""

import pytest
from pyspark.sql import functions as F

from termtally import scorer_for, train, with_tokens
from termtally.operators import lookup as lookups
from termtally.operators.explanation import lookup_term_counts
from termtally.operators.joins import (
    BROADCAST_SETTING,
    fits_broadcast,
    join_skewed,
    count_rows_per_key,
    materialize_and_measure,
)
from termtally.operators.lookup import Lookup
from termtally.operators.reuse import create_literal_table, materialize
from termtally.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.plans import count_shuffled_rows, sum_scan_metric, get_partition_sizes
from tests.queries import SQL
from tests.samples import documents

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": False}


def terms(spark, entries):
    return create_literal_table(spark, entries, "term string, heat bigint")


def vocabulary(spark, n_terms):
    return spark.range(n_terms).selectExpr("'t' || id AS term", "id AS heat")


def make_skewed_tokens(spark, hot_term):
    """Return ten tokens for each of 2,000 terms, plus 10,000 (a third of all) for `hot_term`."""
    term_expr = f"if(id < 20000, 't' || id % 2000, '{hot_term}') AS term"
    return spark.range(0, 30_000, 1, 8).selectExpr("id", term_expr)


@pytest.mark.parametrize("budget", [0, 1000, 1 << 20])
def test_lookup_matches_left_join_for_any_budget(spark, configure, budget):
    configure({BROADCAST_SETTING: budget})
    entries = [(f"t{i}", 2**i + offset) for i in range(30) for offset in range(2)] + [
        (None, 5)
    ]
    keys = ["t29"] * 40 + ["unknown"] * 40 + ["t0", "t7", "rare and unknown", None]
    keys_df = create_literal_table(spark, [(key,) for key in keys], "term string")
    matches = {key: [n for term, n in entries if term == key] or [None] for key in keys}
    joined_df = Lookup.of(terms(spark, entries)).join(keys_df)
    assert_rows(joined_df, [(key, n) for key in keys for n in matches[key]])


def test_lookup_broadcasts_hottest_keys_within_budget(spark, configure):
    configure({BROADCAST_SETTING: 1000})
    hot_rows = Lookup.of(terms(spark, [(f"t{i}", 2**i) for i in range(50)])).hot_rows
    hot_terms = {row.term for row in hot_rows.collect()}
    assert fits_broadcast(hot_rows)
    assert hot_terms and hot_terms == {f"t{i}" for i in range(50 - len(hot_terms), 50)}


def test_term_frequent_in_single_class_is_broadcast(spark, configure):
    configure({BROADCAST_SETTING: 1000})
    shared_term_docs = [
        (i, f"class{i}", [f"t{n}" for n in range(50)]) for i in range(20)
    ]
    scorer = scorer_for(
        train(documents(spark, [*shared_term_docs, (99, "class0", ["common"] * 500)]))
    )
    assert {row.term for row in scorer.packed.lookup.hot_rows.collect()} == {
        None,
        "common",
    }


@pytest.mark.parametrize("budget", [0, 1000])
def test_skewed_misses_are_balanced_across_partitions_without_aqe(
    spark, configure, budget
):
    configure({BROADCAST_SETTING: budget, **AQE_DISABLED_CONF})
    skewed_df = spark.range(0, 8000, 1, 8).selectExpr(
        "if(id % 2 = 0, 'unheard', 't0') AS term"
    )
    partition_sizes = get_partition_sizes(
        Lookup.of(vocabulary(spark, 100)).join(skewed_df)
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 2000


@pytest.mark.parametrize("flood, most_copies", [("unheard", 0), ("t0", 20)])
def test_lookup_rows_are_shuffled_only_for_skewed_terms(
    spark, configure, flood, most_copies
):
    configure({BROADCAST_SETTING: 1000, **AQE_DISABLED_CONF})
    joined_df = Lookup.of(vocabulary(spark, 5000)).join(
        make_skewed_tokens(spark, flood)
    )
    assert count_shuffled_rows(joined_df, "heat") <= most_copies
    assert (
        sum(get_partition_sizes(joined_df)) == 30_000
        and max(get_partition_sizes(joined_df)) < 4500
    )


@pytest.mark.parametrize("budget", [0, 1000, 1 << 20])
def test_broadcast_misses_are_shuffled_without_document_columns(
    spark, configure, budget
):
    configure({BROADCAST_SETTING: budget, **AQE_DISABLED_CONF})
    weights_expr = "array_repeat(doc_id, 3) AS weights"
    docs = spark.range(100).selectExpr("id AS doc_id", weights_expr)
    tokens = make_skewed_tokens(spark, "unheard").selectExpr(
        "id % 100 AS doc_id", weights_expr, "term"
    )
    lookup = Lookup.of(vocabulary(spark, 2000))
    joined_df = lookup.join_wide(tokens, docs)
    assert count_shuffled_rows(joined_df, "weights") <= 100
    assert (
        joined_df.count() == 30_000
        and joined_df.exceptAll(lookup.join(tokens)).isEmpty()
    )


def test_total_shuffles_broadcast_misses_but_not_partial_sums(
    spark, configure, monkeypatch
):
    configure({BROADCAST_SETTING: 20_000, **AQE_DISABLED_CONF})
    lookup = Lookup.of(vocabulary(spark, 2000))
    shuffled_counts = []
    tokens = make_skewed_tokens(spark, "t1999").selectExpr("id % 99 AS doc_id", "term")
    n_missed = tokens.join(lookup.hot_rows, "term", "left_anti").distinct().count()

    def spy_materialize(df):
        shuffled_counts.append(count_shuffled_rows(df, "missed"))
        return materialize(df)

    monkeypatch.setattr(lookups, "materialize", spy_materialize)
    totals = lookup.total(tokens, ["term"], ["doc_id"], {"total": "heat"})
    assert shuffled_counts == [n_missed]
    assert_rows(
        totals, tokens.join(lookup.rows, "term").groupBy("doc_id").sum("heat").collect()
    )


def test_small_batch_scans_only_buckets_of_its_rare_terms(spark, configure):
    configure({BROADCAST_SETTING: 1000, **AQE_DISABLED_CONF})
    batch = materialize_and_measure(
        count_rows_per_key(terms(spark, [("t1", 0), ("t2", 0)]), F.xxhash64("term"))
    )
    matched_df = Lookup.of(vocabulary(spark, 5000))._rows_of(batch)
    assert_rows(matched_df.select("term"), [("t1",), ("t2",)])
    assert sum_scan_metric(matched_df, "numOutputRows") < 5000 / 3


def test_skew_join_shuffles_rare_keys_once_and_salts_hot_keys(spark, configure):
    configure(AQE_DISABLED_CONF)
    skewed_df = make_skewed_tokens(spark, "t0")
    joined_df = join_skewed(
        skewed_df, vocabulary(spark, 2000), ["term"], by=F.col("id")
    )
    assert 2000 < count_shuffled_rows(joined_df, "heat") <= 2020
    assert (
        joined_df.filter("term = 't' || heat").count() == 30_000
        and max(get_partition_sizes(joined_df)) < 7500
    )


def test_skew_join_matches_null_keys_and_mixed_numeric_types(spark):
    skewed_df = spark.range(2000).selectExpr("id", "if(id % 2 = 0, 7, NULL) AS key")
    lookup_df = create_literal_table(
        spark, [(7, "a"), (None, "b"), (2**40, "c")], "key bigint, value string"
    )
    joined_df = join_skewed(skewed_df, lookup_df, ["key"], by=F.col("id"))
    assert_rows(joined_df.groupBy("value").count(), [("a", 1000), ("b", 1000)])


def test_over_budget_lookup_reads_documents_once_without_checkpointing_token_rows(
    spark, data_root, configure, monkeypatch
):
    configure({BROADCAST_SETTING: 5000})
    folder = data_root / "sf0.001"
    rows_read = spark.sparkContext.accumulator(0)
    checkpointed_dfs = []
    model = train(with_tokens(read_table(spark, str(folder), "train_docs")))
    test_df = read_table(spark, str(folder), "test_docs")
    original_checkpoint = type(test_df).checkpoint

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def spy_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(type(test_df), "checkpoint", spy_checkpoint)
    result_df = lookup_term_counts(
        with_tokens(test_df.mapInArrow(count_rows_read, test_df.schema)), model
    )
    assert_matches_sql(result_df, SQL["lookup_term_counts"], folder)
    assert rows_read.value == test_df.count()
    assert [df.count() for df in checkpointed_dfs if "doc_id" in df.columns] == [
        test_df.count()
    ]
