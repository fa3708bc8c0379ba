"""DuckDB SQL for the expected final tables of the streaming queries, computed in one batch."""

from termtally.plans.common_sql import (
    SAVED_MODEL_CTES,
    build_count_ctes,
    documented,
    build_scoring_ctes,
    build_query,
    utc_date,
)

STREAM_TRAIN_COUNTS = build_query(
    build_count_ctes(),
    "SELECT label, term, n, n_docs FROM term_counts JOIN stats USING (label)",
)

STREAM_MODEL_UPKEEP = build_query(
    build_count_ctes("edited"), "SELECT label, n_docs, n_tokens, n_terms FROM stats"
)

STREAM_CLASSIFY = build_query(
    documented("incoming"),
    "SELECT doc_id, feed, predicted, score FROM predictions JOIN incoming USING (doc_id)",
)

STREAM_REVIEW_CONFUSION = build_query(
    documented("incoming"),
    """
    SELECT label AS actual, predicted, count(*) AS n_docs
    FROM predictions JOIN reviews USING (doc_id)
    WHERE predicted IS NOT NULL GROUP BY label, predicted""",
)

STREAM_CLASS_VOLUMES = build_query(
    SAVED_MODEL_CTES,
    build_scoring_ctes("incoming"),
    f"""
    SELECT {utc_date("published_at")} AS published_on, predicted, count(*) AS n_docs
    FROM predictions JOIN incoming USING (doc_id)
    WHERE epoch_us(received_at) - epoch_us(published_at) <= 24 * 3600 * 1000000::BIGINT
        AND predicted IS NOT NULL
    GROUP BY ALL""",
)

STREAM_VOCABULARY_DRIFT = build_query(
    f"""
    unseen AS (
        SELECT doc_id, count(*) AS n
        FROM (SELECT doc_id, unnest(tokens) AS term FROM incoming)
        ANTI JOIN (SELECT unnest(tokens) AS term FROM train) USING (term) GROUP BY doc_id),
    windowed AS (
        SELECT coalesce(feed, 'unknown') AS feed, len(tokens) AS length, coalesce(n, 0) AS n,
               {utc_date("published_at")} - unnest(range(7))::INT AS window_start
        FROM incoming LEFT JOIN unseen USING (doc_id) WHERE published_at IS NOT NULL)""",
    """
    SELECT feed, window_start, count(*) AS n_docs, sum(length)::BIGINT AS n_tokens,
           sum(n)::BIGINT AS n_unseen, n_unseen / nullif(n_tokens, 0) AS unseen_rate
    FROM windowed GROUP BY feed, window_start""",
)
