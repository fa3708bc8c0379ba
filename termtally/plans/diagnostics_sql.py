"""DuckDB reference SQL for the diagnostic queries that have exact results."""

from termtally.plans.common_sql import documented, build_query

_SCORING_CTES = documented("labelled_test")

UNSEEN_TERM_RATES = build_query(
    _SCORING_CTES,
    """
    per_document AS (
        SELECT doc_id, actual, count(o.term) AS length,
               count(o.term) FILTER (n IS NULL) AS in_class,
               count(o.term) FILTER (o.term NOT IN (SELECT term FROM term_counts)) AS anywhere
        FROM scoring LEFT JOIN occurrences o USING (doc_id)
        LEFT JOIN term_counts t ON t.label = actual AND t.term = o.term
        GROUP BY doc_id, actual)""",
    """
    SELECT actual AS label, count(*) AS n_docs, sum(length)::BIGINT AS n_tokens,
           sum(in_class)::BIGINT AS n_unseen_in_class, sum(anywhere)::BIGINT AS n_unseen_anywhere,
           n_unseen_anywhere / nullif(n_tokens, 0) AS unseen_rate,
           count(*) FILTER (length > 0 AND anywhere = length) AS n_blind_docs
    FROM per_document GROUP BY actual""",
)

WORST_ERRORS = build_query(
    _SCORING_CTES,
    """
    SELECT p.actual,
           row_number() OVER (
               PARTITION BY p.actual ORDER BY round(p.score - s.score, 6) DESC, p.doc_id) AS place,
           p.doc_id, predicted, p.score AS predicted_score, s.score AS actual_score
    FROM predictions p JOIN scores s ON s.doc_id = p.doc_id AND s.candidate = p.actual
    WHERE predicted <> p.actual QUALIFY place <= 10""",
)

ACCURACY_BY_LENGTH = build_query(
    _SCORING_CTES,
    """
    SELECT coalesce(list_max([1::BIGINT << e FOR e IN range(40) IF 1::BIGINT << e <= n_tokens]), 0)
               AS min_tokens,
           count(*) AS n_docs, count(*) FILTER (predicted = actual) AS n_correct,
           n_correct / n_docs AS accuracy
    FROM predictions GROUP BY 1""",
)

CLASS_AUC = build_query(
    _SCORING_CTES,
    """
    leads AS (
        SELECT candidate AS label, actual = candidate AS own,
               coalesce(round(score - max(score) OVER (
                   PARTITION BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                   EXCLUDE CURRENT ROW), 6), 0) AS lead
        FROM scores),
    midranks AS (
        SELECT *, rank() OVER (PARTITION BY label ORDER BY lead)
                  + (count(*) OVER (PARTITION BY label, lead) - 1) / 2 AS midrank
        FROM leads)""",
    """
    SELECT label, count(*) FILTER (own) AS n_pos, count(*) FILTER (NOT own) AS n_neg,
           (sum(midrank) FILTER (own) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
    FROM candidates LEFT JOIN midranks USING (label) GROUP BY label""",
)

PRECISION_RECALL_BY_THRESHOLD = build_query(
    _SCORING_CTES,
    """
    cases AS (
        SELECT label, min_percent, actual,
               predicted = label AND round(confidence, 6) >= min_percent / 100 AS accepted
        FROM (SELECT v, label, unnest([0, 60, 80, 90, 95, 99])::BIGINT AS min_percent
              FROM candidates)
        LEFT JOIN predictions USING (v))""",
    """
    SELECT label, min_percent, count(*) FILTER (accepted) AS n_accepted,
           count(*) FILTER (accepted AND actual = label) AS tp,
           tp / nullif(n_accepted, 0) AS "precision",
           tp / nullif(count(*) FILTER (actual = label), 0) AS recall
    FROM cases GROUP BY label, min_percent""",
)

CALIBRATION_BINS = build_query(
    _SCORING_CTES,
    """
    SELECT least(floor(confidence::DECIMAL(9, 6) * 10), 9)::BIGINT AS bin, count(*) AS n_docs,
           avg(confidence) AS mean_confidence, avg((predicted = actual)::INT) AS accuracy
    FROM predictions WHERE predicted IS NOT NULL GROUP BY 1""",
)
