"""DuckDB reference SQL for the evaluation queries."""

from termtally.plans.common_sql import (
    COMPAT,
    DOCUMENTED,
    SAVED_MODEL_CTES,
    WORD_TOKENS,
    build_count_ctes,
    documented,
    build_split_sql,
    build_metric_ctes,
    build_scoring_ctes,
    build_query,
)

_EVALUATION_CTES = f"{documented('labelled_test')}, {build_metric_ctes()}"
_SELECT_WITH_MACRO_METRICS = "SELECT * EXCLUDE (v) FROM metrics JOIN macro USING (v)"

_REPORT_CLASSES = "['ASKEV', 'BRUVIA', 'DOLMETH']"
_REPORT_EVALUATION_CTES = ",".join(
    [
        build_count_ctes(f"train WHERE label IN {_REPORT_CLASSES}"),
        DOCUMENTED,
        build_scoring_ctes(f"test WHERE label IN {_REPORT_CLASSES}"),
        build_metric_ctes(f"SELECT 0 AS v, unnest({_REPORT_CLASSES}) AS label"),
    ]
)

EVALUATE_SAVED_MODEL = build_query(
    SAVED_MODEL_CTES,
    build_scoring_ctes("test WHERE label IN (SELECT label FROM candidates)"),
    build_metric_ctes("SELECT v, label FROM candidates"),
    _SELECT_WITH_MACRO_METRICS,
)

EVALUATE_DOCUMENTED_MODEL = build_query(
    _EVALUATION_CTES, "SELECT * EXCLUDE (v) FROM metrics"
)

CORPUS_TO_METRICS = build_query(
    f"""
    sides AS (
        SELECT *, file_path AS doc_id
        FROM {build_split_sql("listed_corpus", "taxonomy, label", "doc_key")}),
    sizes AS (
        SELECT taxonomy AS v, label, count(*) FILTER (split = 'train') AS n_train,
               count(*) FILTER (split = 'test') AS n_test
        FROM sides GROUP BY ALL)""",
    build_count_ctes("sides WHERE split = 'train'", "tokens[2:]", v="taxonomy"),
    COMPAT,
    build_scoring_ctes("sides WHERE split = 'test'", v="taxonomy"),
    build_metric_ctes(),
    """
    SELECT v AS taxonomy, * EXCLUDE (v, tp, fp, fn)
    FROM sizes JOIN metrics USING (v, label) JOIN macro USING (v)""",
)

EVALUATE = build_query(
    build_count_ctes(tokens="tokens[2:]"),
    COMPAT,
    build_scoring_ctes("labelled_test"),
    build_metric_ctes(),
    _SELECT_WITH_MACRO_METRICS,
)

CONFUSION_MATRIX = build_query(
    _EVALUATION_CTES,
    """
    SELECT actual, predicted, count(doc_id) AS n
    FROM (SELECT label AS actual, unnest((SELECT list(label) FROM metrics)) AS predicted
          FROM metrics)
    LEFT JOIN predictions USING (actual, predicted) GROUP BY ALL""",
)

CLASS_OUTCOMES = build_query(_EVALUATION_CTES, "SELECT label, tp, fp, fn FROM metrics")

CLASS_METRICS = build_query(
    _EVALUATION_CTES,
    """
    SELECT label, coalesce("precision", 0) AS "precision", coalesce(recall, 0) AS recall,
           coalesce(f1, 0) AS f1
    FROM metrics""",
)

MACRO_METRICS = build_query(
    _EVALUATION_CTES,
    """
    SELECT count(*) AS n_classes, max(COLUMNS('^macro_')),
           avg(coalesce("precision", 0)) AS macro_precision_zero,
           avg(coalesce(recall, 0)) AS macro_recall_zero, avg(coalesce(f1, 0)) AS macro_f1_zero
    FROM metrics JOIN macro USING (v)""",
)

SUMMARY_METRICS = build_query(
    _EVALUATION_CTES,
    """
    zeroed AS (
        SELECT coalesce("precision", 0) AS p, coalesce(recall, 0) AS r, coalesce(f1, 0) AS f,
               (tp + fn) / nullif(sum(tp + fn) OVER (), 0) AS share
        FROM metrics),
    micro AS (
        SELECT sum(tp) / nullif(sum(tp + fp), 0) AS p, sum(tp) / nullif(sum(tp + fn), 0) AS r
        FROM metrics)""",
    """
    SELECT 'macro' AS averaging, max(macro_precision) AS "precision",
           max(macro_recall) AS recall, max(macro_f1) AS f1 FROM macro
    UNION ALL SELECT 'macro_zero', avg(p), avg(r), avg(f) FROM zeroed
    UNION ALL SELECT 'weighted', sum(p * share), sum(r * share), sum(f * share) FROM zeroed
    UNION ALL SELECT 'micro', p, r, 2 * p * r / nullif(p + r, 0) FROM micro""",
)

CONFUSION_REPORT = build_query(
    _REPORT_EVALUATION_CTES,
    """
    SELECT label AS actual, count(*) FILTER (predicted = 'ASKEV') AS askev,
           count(*) FILTER (predicted = 'BRUVIA') AS bruvia,
           count(*) FILTER (predicted = 'DOLMETH') AS dolmeth
    FROM metrics LEFT JOIN predictions ON predictions.actual = label GROUP BY label""",
)

METRICS_REPORT = build_query(
    _REPORT_EVALUATION_CTES,
    """
    SELECT metric, max(x) FILTER (label = 'ASKEV') AS askev,
           max(x) FILTER (label = 'BRUVIA') AS bruvia, max(x) FILTER (label = 'DOLMETH') AS dolmeth,
           (askev + bruvia + dolmeth) / 3 AS macro
    FROM (SELECT label, unnest(['precision', 'recall', 'f1']) AS metric,
                 unnest(["precision", recall, f1]) AS x
          FROM metrics)
    GROUP BY metric""",
)

EVALUATE_JOINED_LABELS = build_query(
    f"""
    targets AS (
        SELECT doc_id, {WORD_TOKENS} AS tokens, unnest(['quality', 'toxic']) AS target,
               unnest([quality::VARCHAR, toxic::VARCHAR]) AS label
        FROM documents JOIN labels USING (doc_id)),
    sides AS {build_split_sql("targets", "target, label")}""",
    build_count_ctes("sides WHERE split = 'train'", v="target"),
    DOCUMENTED,
    build_scoring_ctes("sides WHERE split = 'test'", v="target"),
    """
    SELECT v AS target, actual, predicted, count(*) AS n_docs
    FROM predictions WHERE predicted IS NOT NULL GROUP BY ALL""",
)
