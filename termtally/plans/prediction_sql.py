"""DuckDB SQL for the expected results of the prediction queries."""

from termtally.plans.common_sql import (
    COMPAT,
    PREDICTION_CTES,
    DOCUMENTED,
    IS_LISTED,
    SAVED_MODEL_CTES,
    WORD_TOKENS,
    build_count_ctes,
    documented,
    build_split_sql,
    build_scoring_ctes,
    build_query,
)

_SELECT_WITH_ACTUAL = "SELECT doc_id, actual, predicted, score FROM predictions"
_SELECT_WITHOUT_ACTUAL = "SELECT doc_id, predicted, score FROM predictions"
_IN_VOCABULARY = "term IN (SELECT term FROM term_counts)"
_VOCABULARY_SIZE = "(SELECT count(DISTINCT term) FROM term_counts)"

IDENTIFY_LANGUAGE = build_query(
    f"prose AS (SELECT doc_id, lang AS label, {WORD_TOKENS} AS tokens FROM documents)",
    f"sides AS {build_split_sql('prose')}",
    build_count_ctes("sides WHERE split = 'train'"),
    DOCUMENTED,
    build_scoring_ctes("sides WHERE split = 'test'"),
    _SELECT_WITH_ACTUAL,
)

CLASSIFY_WITH_SAVED_MODEL = build_query(
    SAVED_MODEL_CTES, build_scoring_ctes("incoming"), _SELECT_WITHOUT_ACTUAL
)

PREDICT = build_query(documented("incoming"), _SELECT_WITHOUT_ACTUAL)

PREDICT_DOCUMENTED = build_query(documented(), _SELECT_WITH_ACTUAL)

PREDICT_COMPAT = build_query(
    build_count_ctes(f"train WHERE {IS_LISTED}", "tokens[2:]"),
    COMPAT,
    build_scoring_ctes(),
    _SELECT_WITH_ACTUAL,
)

PREDICT_SHARED_VOCABULARY = build_query(
    build_count_ctes(),
    f"""
    lookup AS (SELECT * FROM term_counts),
    candidates AS (
        SELECT *, 1 AS alpha, n_tokens + {_VOCABULARY_SIZE} AS denominator
        FROM stats WHERE n_tokens > 0)""",
    build_scoring_ctes(only=_IN_VOCABULARY),
    _SELECT_WITH_ACTUAL,
)

PREDICT_COMPLEMENT = build_query(
    build_count_ctes(),
    f"""
    lookup AS (
        SELECT s.v, s.label, t.term, sum(t.n) AS n
        FROM stats s JOIN term_counts t ON t.label <> s.label GROUP BY ALL),
    candidates AS (
        SELECT v, label, 0 AS log_prior,
               sum(n_tokens) OVER () - n_tokens + {_VOCABULARY_SIZE} AS denominator
        FROM stats WHERE n_tokens > 0)""",
    build_scoring_ctes(
        per_token="-ln((coalesce(n, 0) + 1) / denominator)", only=_IN_VOCABULARY
    ),
    _SELECT_WITH_ACTUAL,
)

PREDICT_BERNOULLI = build_query(
    build_count_ctes(tokens="list_distinct(tokens)"),
    """
    vocabulary AS (SELECT v, term FROM term_counts GROUP BY ALL HAVING sum(n) >= 5),
    chances AS (
        SELECT label, term, (coalesce(n, 0) + 1) / (n_docs + 2) AS p
        FROM stats JOIN vocabulary USING (v) LEFT JOIN term_counts USING (label, term)),
    all_absent AS (SELECT label, fsum(ln(1 - p)) AS absent FROM chances GROUP BY label),
    scoring AS (SELECT 0 AS v, doc_id, label AS actual, tokens FROM test),
    presences AS (
        SELECT doc_id, label, fsum(ln(p) - ln(1 - p)) AS present
        FROM (SELECT doc_id, unnest(list_distinct(tokens)) AS term FROM scoring)
        JOIN chances USING (term) GROUP BY ALL),
    scores AS (
        SELECT v, doc_id, actual, label AS candidate,
               log_prior + coalesce(absent, 0) + coalesce(present, 0) AS score
        FROM scoring JOIN stats USING (v)
        LEFT JOIN all_absent USING (label) LEFT JOIN presences USING (doc_id, label)
        WHERE n_tokens > 0)""",
    PREDICTION_CTES,
    _SELECT_WITH_ACTUAL,
)

CANDIDATE_CLASSES = build_query(
    documented(),
    """
    SELECT doc_id, count(place) AS n_candidates,
           coalesce(list(candidate ORDER BY place) FILTER (place > 0), []) AS candidates
    FROM test LEFT JOIN ranked USING (doc_id) GROUP BY doc_id""",
)

LOOKUP_TERM_COUNTS = build_query(
    documented(),
    """
    hits AS (
        SELECT doc_id, label, count(*) AS n_hits, sum(n) AS count_sum
        FROM occurrences JOIN term_counts USING (term) GROUP BY ALL)""",
    """
    SELECT doc_id, label AS candidate, len(tokens) AS n_tokens,
           coalesce(n_hits, 0) AS n_hits, coalesce(count_sum, 0)::BIGINT AS count_sum
    FROM scoring JOIN stats USING (v) LEFT JOIN hits USING (doc_id, label)""",
)

CLASS_SCORES = build_query(
    documented(), "SELECT doc_id, candidate, log_prior, log_lik, score FROM scores"
)

DOC_LOG_LIKELIHOOD = build_query(
    build_count_ctes(tokens="tokens[2:]"),
    COMPAT,
    build_scoring_ctes(),
    "SELECT doc_id, candidate, log_lik FROM scores",
)

BEST_CLASS = build_query(
    documented(), "SELECT doc_id, predicted, score, confidence FROM predictions"
)

BEST_OF_ALL_FOLDERS = build_query(
    build_count_ctes("(SELECT taxonomy || '/' || label AS label, tokens FROM corpus)"),
    DOCUMENTED,
    build_scoring_ctes("incoming"),
    _SELECT_WITHOUT_ACTUAL,
)

TOP_CLASSES_WITH_POSTERIORS = build_query(
    documented("incoming"),
    """
    SELECT doc_id, place, candidate, if(posterior < 1e-12, 0, posterior) AS posterior
    FROM ranked WHERE place <= 3""",
)

ROUTE_BY_CONFIDENCE = build_query(
    documented("incoming"),
    """
    SELECT doc_id, predicted, confidence,
           if(round(confidence, 6) >= 0.9, 'filed', 'review') AS route, content
    FROM predictions JOIN incoming USING (doc_id)""",
)

EXPLAIN_PREDICTIONS = build_query(
    documented(),
    """
    sides AS (
        SELECT doc_id, term, repeats, place, label,
               ln((coalesce(n, 0) + 1) / denominator) AS log_likelihood
        FROM (SELECT doc_id, term, count(*) AS repeats FROM occurrences GROUP BY ALL)
        JOIN (SELECT doc_id, place, candidate AS label FROM ranked WHERE place <= 2) USING (doc_id)
        JOIN candidates USING (label) LEFT JOIN lookup USING (label, term)),
    weights AS (
        SELECT doc_id, a.label AS predicted, b.label AS runner_up, term,
               a.repeats * (a.log_likelihood - b.log_likelihood) AS weight
        FROM sides a JOIN sides b USING (doc_id, term) WHERE a.place = 1 AND b.place = 2)""",
    """
    SELECT doc_id,
           row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term) AS place,
           predicted, runner_up, term, weight
    FROM weights WHERE round(weight, 6) > 0 QUALIFY place <= 5""",
)

CLASSIFY_BY_EACH_TAXONOMY = build_query(
    build_count_ctes("listed_corpus", v="taxonomy"),
    DOCUMENTED,
    build_scoring_ctes(
        "incoming", v="unnest((SELECT list(DISTINCT v) FROM candidates))"
    ),
    "SELECT doc_id, v AS taxonomy, predicted, score FROM predictions",
)

COMPARE_SAVED_AND_RETRAINED = f"""
    SELECT saved.predicted AS old_class, fresh.predicted AS new_class, count(*) AS n_docs
    FROM ({CLASSIFY_WITH_SAVED_MODEL}) saved JOIN ({PREDICT}) fresh USING (doc_id)
    WHERE old_class IS NOT NULL AND new_class IS NOT NULL GROUP BY ALL"""

DETECT_NOVEL_STORIES = build_query(
    build_count_ctes("train", v="unnest(['story', 'held out'])"),
    DOCUMENTED,
    """
    judged AS (
        SELECT 'story' AS kind, doc_id, label, tokens FROM incoming
        UNION ALL SELECT 'held out', doc_id, label, tokens
        FROM test ANTI JOIN train_docs USING (doc_id)
        WHERE label IN (SELECT label FROM candidates))""",
    build_scoring_ctes("judged WHERE len(tokens) > 0", v="kind"),
    """
    fits AS (
        SELECT v, doc_id, (max(log_lik) - avg(log_lik)) / any_value(len(tokens)) AS fit
        FROM scores JOIN scoring USING (v, doc_id) GROUP BY v, doc_id),
    known AS (SELECT round(fit, 6) AS level FROM fits WHERE v = 'held out'),
    placed AS (
        SELECT doc_id, fit,
               (1 + (SELECT count(*) FROM known WHERE level <= round(fit, 6)))
               / (1 + (SELECT count(*) FROM known)) AS p_value
        FROM fits WHERE v = 'story')""",
    """
    SELECT doc_id, fit, p_value, coalesce(p_value <= 0.05, false) AS novel
    FROM incoming LEFT JOIN placed USING (doc_id)""",
)
