"""Shared SQL fragments for the DuckDB reference queries.

The SQL favours clarity over speed: every token is joined to every class, and every model
variant is trained from scratch. Column ``v`` identifies the variant and is 0 when there is
only one.
"""

LINE_TOKENS = r"""
    CASE WHEN coalesce(content, '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')
    END"""

WORD_TOKENS = r"regexp_extract_all(coalesce(text, ''), '[^ \t\r\n]+')"

IS_LISTED = "label IN (SELECT label FROM class_list)"


def utc_date(column: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def build_split_sql(
    source: str, partition_by: str = "label", key: str = "doc_id"
) -> str:
    """Build a subquery of labelled rows with their ``rank``, ``class_size`` and ``split``."""
    return f"""(
        SELECT *,
               row_number() OVER (PARTITION BY {partition_by} ORDER BY md5('42:' || {key})) - 1 AS rank,
               count(*) OVER (PARTITION BY {partition_by}) AS class_size,
               CASE WHEN rank < floor(0.8 * class_size) THEN 'train' ELSE 'test' END AS split
        FROM {source} WHERE label IS NOT NULL)"""


def build_parsed_lines_sql(source: str) -> str:
    """Build a subquery that parses model lines, adding ``ok``, ``label``, ``term`` and ``n``."""
    return rf"""(
        SELECT * EXCLUDE (key, digits, head, tail),
               CASE WHEN ok THEN if(file_name = 'job2', head, key) END AS label,
               CASE WHEN ok AND file_name = 'job2' THEN tail END AS term,
               CASE WHEN ok THEN try_cast(digits AS BIGINT) END AS n
        FROM (
            SELECT *,
                   regexp_extract(line, '\A([^ \t]+)[ \t]+([0-9]{{1,10}})\z', 1) AS key,
                   regexp_extract(line, '\A([^ \t]+)[ \t]+([0-9]{{1,10}})\z', 2) AS digits,
                   regexp_extract(key, '(?s)\A([^-]+)-(.*)', 1) AS head,
                   regexp_extract(key, '(?s)\A([^-]+)-(.*)', 2) AS tail,
                   key <> '' AND (file_name IN ('job1', 'job3')
                                  OR file_name = 'job2' AND replace(tail, '-', '') <> '') AS ok
            FROM {source}))"""


INPUT_CTES = f"""
    train AS (SELECT doc_id, label, {LINE_TOKENS} AS tokens FROM train_docs WHERE label IS NOT NULL),
    test AS (SELECT doc_id, label, {LINE_TOKENS} AS tokens FROM test_docs),
    labelled_test AS (SELECT * FROM test WHERE label IS NOT NULL),
    incoming AS (
        SELECT *, NULL::VARCHAR AS label, {LINE_TOKENS} AS tokens
        FROM (SELECT DISTINCT * FROM incoming_docs)),
    files AS (
        SELECT *, string_split(file_path, '/') AS parts,
               CASE WHEN list_bool_or([left(part, 1) IN ('_', '.') FOR part IN parts]) THEN 'hidden'
                    WHEN len(parts) = 3 AND NOT list_contains(parts, '') THEN 'document'
                    ELSE 'misplaced' END AS status
        FROM corpus_files),
    corpus AS (
        SELECT file_path, parts[1] AS taxonomy, parts[2] AS label,
               parts[2] || '/' || parts[3] AS doc_key, content, {LINE_TOKENS} AS tokens
        FROM files WHERE status = 'document'),
    listed_corpus AS (SELECT * FROM corpus SEMI JOIN class_list USING (taxonomy, label)),
    reviews AS (
        SELECT * FROM doc_reviews
        QUALIFY label IS NOT NULL AND row_number() OVER (
            PARTITION BY doc_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
    edits AS (
        SELECT * FROM train_changes WHERE op IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1),
    edited_docs AS (
        SELECT doc_id, label, content, NULL::BIGINT AS change_id
        FROM train_docs ANTI JOIN edits USING (doc_id)
        UNION ALL SELECT doc_id, label, content, change_id FROM edits WHERE op = 'put'),
    edited AS (SELECT doc_id, label, {LINE_TOKENS} AS tokens FROM edited_docs WHERE label IS NOT NULL)"""


def build_query(*parts: str) -> str:
    """Build a query from CTEs and a final SELECT, all of which may reference ``INPUT_CTES``."""
    *ctes, select = parts
    return f"WITH {','.join([INPUT_CTES, *ctes])}\n{select}"


def build_count_ctes(
    source: str = "train", tokens: str = "tokens", v: str = "0"
) -> str:
    """Build the ``term_counts`` and ``stats`` CTEs from training documents."""
    return f"""
    training AS (SELECT {v} AS v, label, {tokens} AS tokens FROM {source}),
    term_counts AS (
        SELECT v, label, term, count(*) AS n
        FROM (SELECT v, label, unnest(tokens) AS term FROM training) GROUP BY ALL),
    stats AS (
        SELECT v, label, n_docs,
               coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_terms, 0) AS n_terms,
               (sum(n_docs) OVER (PARTITION BY v))::BIGINT AS total_docs,
               ln(n_docs / total_docs) AS log_prior
        FROM (SELECT v, label, count(*) AS n_docs FROM training GROUP BY ALL)
        LEFT JOIN (
            SELECT v, label, sum(n) AS n_tokens, count(*) AS n_terms FROM term_counts GROUP BY ALL
        ) USING (v, label))"""


DOCUMENTED = """
    lookup AS (SELECT * FROM term_counts),
    candidates AS (
        SELECT *, 1 AS alpha, n_tokens + n_terms AS denominator FROM stats WHERE n_tokens > 0)"""

COMPAT = """
    lookup AS (
        SELECT v, label, split_part(term, '-', 1) AS term, arg_max(n, term_counts.term) AS n
        FROM term_counts GROUP BY 1, 2, 3),
    candidates AS (SELECT *, 1 AS alpha, n_tokens + n_docs AS denominator FROM stats)"""

SAVED_MODEL_CTES = f"""
    saved AS (
        SELECT 0 AS v, file_name, label, split_part(term, '-', 1) AS term, arg_max(n, line_no) AS n
        FROM {build_parsed_lines_sql("model_lines")} WHERE ok GROUP BY 1, 2, 3, 4),
    lookup AS (SELECT * FROM saved WHERE file_name = 'job2'),
    candidates AS (
        SELECT d.v, d.label, ln(d.n / sum(d.n) OVER ()) AS log_prior,
               1 AS alpha, d.n + coalesce(t.n, 0) AS denominator
        FROM saved d LEFT JOIN saved t ON t.label = d.label AND t.file_name = 'job3'
        WHERE d.file_name = 'job1' AND d.n > 0)"""

PREDICTION_CTES = """
    ranked AS (
        SELECT *, odds / sum(odds) OVER (PARTITION BY v, doc_id) AS posterior,
               row_number() OVER (
                   PARTITION BY v, doc_id ORDER BY round(score, 6) DESC, candidate) AS place
        FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY v, doc_id)) AS odds FROM scores)),
    predictions AS (
        SELECT v, doc_id, actual, len(tokens) AS n_tokens,
               candidate AS predicted, score, posterior AS confidence
        FROM scoring
        LEFT JOIN (SELECT * EXCLUDE (actual) FROM ranked WHERE place = 1) USING (v, doc_id))"""


def build_scoring_ctes(
    source: str = "test",
    v: str = "0",
    per_token: str = "ln((coalesce(n, 0) + alpha) / denominator)",
    only: str = "true",
) -> str:
    """Build ``scores``, ``ranked`` and ``predictions`` CTEs from ``lookup`` and ``candidates``."""
    return f"""
    scoring AS (SELECT {v} AS v, doc_id, label AS actual, tokens FROM {source}),
    occurrences AS (SELECT v, doc_id, unnest(tokens) AS term FROM scoring),
    likelihoods AS (
        SELECT v, doc_id, label, fsum({per_token}) AS log_lik
        FROM (SELECT * FROM occurrences WHERE {only})
        JOIN candidates USING (v) LEFT JOIN lookup USING (v, label, term) GROUP BY ALL),
    scores AS (
        SELECT v, doc_id, actual, label AS candidate, log_prior,
               coalesce(log_lik, 0) AS log_lik, log_prior + coalesce(log_lik, 0) AS score
        FROM scoring JOIN candidates USING (v) LEFT JOIN likelihoods USING (v, doc_id, label)),
    {PREDICTION_CTES}"""


def documented(source: str = "test") -> str:
    """Build the CTEs that train the documented model and score the documents in ``source``."""
    return f"{build_count_ctes()}, {DOCUMENTED}, {build_scoring_ctes(source)}"


def build_metric_ctes(
    classes_sql: str = "SELECT v, label FROM stats UNION SELECT v, actual FROM scoring",
) -> str:
    """Build the ``metrics`` and ``macro`` CTEs from ``predictions`` for the given classes."""
    return f"""
    outcomes AS (
        SELECT v, label,
               count(*) FILTER (actual = label AND predicted = label) AS tp,
               count(*) FILTER (actual <> label AND predicted = label) AS fp,
               count(*) FILTER (actual = label AND predicted IS DISTINCT FROM label) AS fn
        FROM ({classes_sql}) LEFT JOIN predictions USING (v) GROUP BY v, label),
    metrics AS (
        SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
               2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
        FROM outcomes),
    macro AS (
        SELECT v, if(count("precision") = count(*), avg("precision"), NULL) AS macro_precision,
               if(count(recall) = count(*), avg(recall), NULL) AS macro_recall,
               if(count(f1) = count(*), avg(f1), NULL) AS macro_f1
        FROM metrics GROUP BY v)"""
