"""DuckDB reference SQL for the maintenance queries. The SQL retrains models from scratch."""

from termtally.plans.common_sql import (
    DOCUMENTED,
    build_count_ctes,
    build_scoring_ctes,
    build_query,
)

APPLY_TRAIN_CHANGES = build_query(
    "SELECT doc_id, label, content, change_id FROM edited_docs"
)

UPDATE_MODEL_INCREMENTALLY = build_query(
    "versions AS (SELECT *, 'old' AS age FROM train UNION ALL SELECT *, 'new' FROM edited)",
    build_count_ctes("versions", v="age"),
    """
    SELECT label, term, max(n) FILTER (v = 'new') AS n,
           coalesce(max(term_counts.n) FILTER (v = 'old'), 0) AS n_before
    FROM term_counts GROUP BY label, term HAVING bool_or(v = 'new')""",
)

RETRAIN_FROM_REVIEWS = build_query(
    """
    added AS (
        SELECT doc_id, reviews.label, tokens FROM incoming JOIN reviews USING (doc_id)
        WHERE reviews.label IN (SELECT label FROM train)),
    versions AS (
        SELECT *, unnest(['old', 'new']) AS age FROM train UNION ALL SELECT *, 'new' FROM added),
    tested AS (
        SELECT * FROM test ANTI JOIN train_docs USING (doc_id)
        WHERE label IN (SELECT label FROM train))""",
    build_count_ctes("versions", v="age"),
    DOCUMENTED,
    build_scoring_ctes("tested", v="unnest(['old', 'new'])"),
    """
    compared AS (
        SELECT label,
               (SELECT count(*) FROM added WHERE added.label = c.label) AS n_added,
               (SELECT count(*) FROM tested WHERE tested.label = c.label) AS n_test,
               count(*) FILTER (v = 'old') AS old_correct,
               count(*) FILTER (v = 'new') AS new_correct
        FROM (SELECT DISTINCT label FROM train) c
        LEFT JOIN predictions ON actual = label AND predicted = label GROUP BY label),
    decided AS (
        SELECT *, sum(new_correct) OVER () > sum(old_correct) OVER () AS promoted FROM compared)""",
    """
    SELECT decided.*, n_docs
    FROM decided JOIN stats ON stats.label = decided.label AND v = if(promoted, 'new', 'old')""",
)
