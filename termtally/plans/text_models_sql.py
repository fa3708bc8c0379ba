"""DuckDB SQL for the expected results of the text model queries."""

from termtally.plans.common_sql import (
    build_count_ctes,
    build_parsed_lines_sql,
    build_query,
)

_IS_VALID_LABEL = r"label <> '' AND NOT regexp_matches(label, '[- \t\r\n]')"
_IS_VALID_TERM = r"replace(term, '-', '') <> '' AND NOT regexp_matches(term, '[ \t]')"

TEXT_ENTRY_CTES = f"""
    carried AS (SELECT * FROM term_counts WHERE {_IS_VALID_LABEL} AND {_IS_VALID_TERM}),
    entries AS (
        SELECT 'job1' AS file_name, label AS key, n_docs AS n FROM stats WHERE {_IS_VALID_LABEL}
        UNION ALL SELECT 'job2', label || '-' || term, n FROM carried
        UNION ALL SELECT 'job3', label, sum(n) FROM carried GROUP BY label)"""

SELECT_NUMBERED_LINES = """
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY key) AS line_no,
           key || chr(9) || n AS line
    FROM entries"""

_LAST_COUNTS_CTE = f"""
    last_counts AS (
        SELECT model_id, file_name, label, term, arg_max(n, line_no) AS n, count(*) AS n_lines
        FROM {build_parsed_lines_sql("batch_model_lines")} WHERE ok GROUP BY ALL)"""

READ_TEXT_MODELS = f"""
    SELECT model_id, file_name, line_no, ok, label, term, n FROM {build_parsed_lines_sql("batch_model_lines")}"""

AUDIT_TEXT_MODELS = build_query(
    _LAST_COUNTS_CTE,
    """
    SELECT model_id, label, max(n) FILTER (file_name = 'job1') AS n_docs,
           max(n) FILTER (file_name = 'job3') AS stated_tokens,
           coalesce(sum(n) FILTER (file_name = 'job2'), 0)::BIGINT AS summed_tokens,
           count(*) FILTER (file_name = 'job2') AS n_terms,
           coalesce(sum(n_lines - 1) FILTER (file_name = 'job2'), 0)::BIGINT AS n_repeats,
           coalesce(n_docs, 0) > 0 AND n_repeats = 0
               AND coalesce(stated_tokens, 0) = summed_tokens AS consistent
    FROM last_counts GROUP BY model_id, label""",
)

MERGE_TEXT_MODELS = build_query(
    _LAST_COUNTS_CTE,
    """
    SELECT file_name, model_key, sum(n)::BIGINT AS n
    FROM (
        SELECT file_name, concat_ws('-', label, term) AS model_key, n
        FROM last_counts WHERE file_name <> 'job3'
        UNION ALL SELECT 'job3', label, n FROM last_counts WHERE file_name = 'job2')
    WHERE n > 0 GROUP BY ALL""",
)

PARSE_MODEL_LINE = f"SELECT * FROM {build_parsed_lines_sql('batch_model_lines')}"

ENCODE_TERM_KEY = build_query(
    build_count_ctes(),
    f"""
    SELECT label, term, label || '-' || term AS key, {_IS_VALID_LABEL} AND {_IS_VALID_TERM} AS fits
    FROM term_counts""",
)

SORT_TERM_COUNTS = build_query(
    build_count_ctes(),
    "SELECT label || '-' || term AS key, n FROM term_counts ORDER BY key",
)

WRITE_MODEL = build_query(build_count_ctes(), TEXT_ENTRY_CTES, SELECT_NUMBERED_LINES)

READ_MODEL = build_query(
    build_count_ctes(),
    TEXT_ENTRY_CTES,
    """
    SELECT label, term, n, n_docs, (sum(n) OVER (PARTITION BY label))::BIGINT AS n_tokens,
           count(*) OVER (PARTITION BY label) AS n_terms
    FROM carried JOIN (SELECT label, n_docs FROM stats) USING (label)""",
)
