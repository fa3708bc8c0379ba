"""DuckDB SQL for the expected results of the validation queries."""

from termtally.plans.common_sql import (
    PREDICTION_CTES,
    DOCUMENTED,
    IS_LISTED,
    build_count_ctes,
    build_split_sql,
    build_scoring_ctes,
    build_query,
    utc_date,
)

_UNNEST_SETTINGS = "unnest((SELECT list(v) FROM settings))"

_ACCURACY_CTES = f"""
    {build_scoring_ctes("labelled_test", v=_UNNEST_SETTINGS)},
    accuracies AS (
        SELECT v, count(doc_id) AS n_test, count(*) FILTER (predicted = actual) AS n_correct
        FROM settings LEFT JOIN predictions USING (v) GROUP BY v)"""

CROSS_VALIDATE = build_query(
    f"folded AS (SELECT *, rank % 5 AS fold FROM {build_split_sql('train')})",
    build_count_ctes(
        "(SELECT *, unnest(range(5)) AS held FROM folded) WHERE fold <> held", v="held"
    ),
    DOCUMENTED,
    build_scoring_ctes("folded", v="fold"),
    """
    SELECT v AS fold, label, count(*) FILTER (actual = label) AS n_test,
           count(*) FILTER (predicted = label) AS n_predicted,
           count(*) FILTER (actual = label AND predicted = label) AS n_correct
    FROM (SELECT DISTINCT label, unnest(range(5)) AS v FROM train)
    LEFT JOIN predictions USING (v) GROUP BY v, label""",
)

LEAVE_ONE_OUT = build_query(
    build_count_ctes(),
    """
    scoring AS (SELECT 0 AS v, doc_id, label AS actual, tokens FROM train),
    own AS (
        SELECT doc_id, actual, term, count(*) AS repeats
        FROM (SELECT doc_id, actual, unnest(tokens) AS term FROM scoring) GROUP BY ALL),
    removed AS (
        SELECT doc_id, actual AS label, sum(repeats) AS own_tokens,
               count(*) FILTER (n = repeats) AS own_terms
        FROM own JOIN term_counts t ON t.label = actual AND t.term = own.term GROUP BY 1, 2),
    remaining AS (
        SELECT v, doc_id, actual, label, n_docs - (label = actual)::INT AS docs_left, total_docs,
               n_tokens - coalesce(own_tokens, 0) AS tokens_left,
               n_terms - coalesce(own_terms, 0) AS terms_left
        FROM scoring JOIN stats USING (v) LEFT JOIN removed USING (doc_id, label)
        WHERE tokens_left > 0),
    scores AS (
        SELECT remaining.v, doc_id, actual, label AS candidate,
               any_value(ln(docs_left / (total_docs - 1))) + coalesce(fsum(repeats * ln(
                   (coalesce(n, 0) - if(label = actual, repeats, 0) + 1)
                   / (tokens_left + terms_left))), 0) AS score
        FROM remaining LEFT JOIN own USING (doc_id, actual)
        LEFT JOIN term_counts USING (label, term) GROUP BY 1, 2, 3, 4)""",
    PREDICTION_CTES,
    "SELECT doc_id, actual, predicted, score FROM predictions",
)

DAILY_TEST_THEN_TRAIN = build_query(
    f"""
    reviewed AS (
        SELECT doc_id, reviews.label, tokens, {utc_date("received_at")} AS received_on,
               {utc_date("reviewed_at")} AS reviewed_on
        FROM incoming JOIN reviews USING (doc_id)),
    known AS (
        SELECT * FROM (SELECT DISTINCT received_on AS today FROM reviewed)
        JOIN reviewed ON received_on < today AND reviewed_on < today)""",
    build_count_ctes("known", v="today"),
    DOCUMENTED,
    build_scoring_ctes("reviewed", v="received_on"),
    """
    SELECT v AS received_on, (SELECT count(*) FROM known WHERE today = v) AS n_train,
           count(*) AS n_docs, count(*) FILTER (predicted = actual) AS n_correct
    FROM predictions GROUP BY v""",
)

LEARNING_CURVE = build_query(
    f"""
    settings AS (SELECT unnest([5, 10, 25, 50, 100])::BIGINT AS v),
    shares AS (
        SELECT * FROM {build_split_sql("train")} JOIN settings ON rank < floor(class_size * v / 100))""",
    build_count_ctes("shares", v="v"),
    DOCUMENTED,
    _ACCURACY_CTES,
    """
    SELECT v AS train_percent, (SELECT count(*) FROM shares WHERE shares.v = a.v) AS n_train,
           n_test, n_correct
    FROM accuracies a""",
)

SMOOTHING_SWEEP = build_query(
    "settings AS (SELECT unnest([0.01, 0.1, 0.5, 1, 2, 5])::DOUBLE AS v)",
    build_count_ctes(v=_UNNEST_SETTINGS),
    """
    lookup AS (SELECT * FROM term_counts),
    candidates AS (
        SELECT *, v AS alpha, n_tokens + v * n_terms AS denominator
        FROM stats WHERE n_tokens > 0)""",
    _ACCURACY_CTES,
    """
    SELECT v AS alpha, n_test, n_correct,
           row_number() OVER (ORDER BY n_correct DESC, v) = 1 AS is_best
    FROM accuracies""",
)

PRUNING_SWEEP = build_query(
    "settings AS (SELECT unnest([1, 2, 5, 10])::BIGINT AS v)",
    build_count_ctes(v=_UNNEST_SETTINGS),
    """
    lookup AS (SELECT * FROM term_counts WHERE n >= v),
    candidates AS (
        SELECT v, label, log_prior, 1 AS alpha, sum(n) + count(*) AS denominator
        FROM stats JOIN lookup USING (v, label) GROUP BY 1, 2, 3)""",
    _ACCURACY_CTES,
    """
    SELECT v AS min_count, (SELECT count(*) FROM lookup WHERE lookup.v = a.v) AS n_entries,
           n_test, n_correct
    FROM accuracies a""",
)

COMPARE_PRESETS = build_query(
    f"""
    settings AS (
        SELECT v, v & 4 > 0 AS drop_first, v & 2 > 0 AS cut_hyphens, v & 1 > 0 AS add_docs
        FROM range(8) AS numbers(v)),
    copies AS (SELECT *, {_UNNEST_SETTINGS} AS v FROM train WHERE {IS_LISTED})""",
    build_count_ctes(
        "copies JOIN settings USING (v)", "if(drop_first, tokens[2:], tokens)", v="v"
    ),
    """
    lookup AS (
        SELECT v, label, if(cut_hyphens, split_part(term, '-', 1), term) AS term,
               arg_max(n, term_counts.term) AS n
        FROM term_counts JOIN settings USING (v) GROUP BY 1, 2, 3),
    candidates AS (
        SELECT *, 1 AS alpha, n_tokens + if(add_docs, n_docs, n_terms) AS denominator
        FROM stats JOIN settings USING (v) WHERE denominator > 0)""",
    build_scoring_ctes(f"test WHERE {IS_LISTED}", v=_UNNEST_SETTINGS),
    """
    SELECT drop_first, cut_hyphens, add_docs, count(doc_id) AS n_test,
           count(*) FILTER (predicted = actual) AS n_correct,
           count(*) FILTER (predicted IS DISTINCT FROM baseline) AS n_changed
    FROM settings LEFT JOIN predictions USING (v)
    LEFT JOIN (SELECT doc_id, predicted AS baseline FROM predictions WHERE v = 0) USING (doc_id)
    GROUP BY 1, 2, 3""",
)
