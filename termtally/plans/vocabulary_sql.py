"""DuckDB SQL for the expected results of the exact vocabulary queries."""

from termtally.plans.common_sql import build_count_ctes, build_query

SELECT_TERMS_CHI_SQUARE = build_query(
    build_count_ctes(tokens="list_distinct(tokens)"),
    """
    tables AS (
        SELECT label, term, total_docs, n::HUGEINT AS a, sum(n) OVER (PARTITION BY term) - a AS b,
               n_docs - a AS c, total_docs - a - b - c AS d
        FROM term_counts JOIN stats USING (label)),
    tied AS (
        SELECT label, term, a::BIGINT AS n_docs,
               total_docs * (a * d - b * c) * (a * d - b * c)
                   / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi2
        FROM tables WHERE a * d > b * c)""",
    """
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY round(chi2, 6) DESC, term) AS place,
           term, n_docs, chi2
    FROM tied QUALIFY place <= 100""",
)

DISTINCTIVE_TERMS = build_query(
    build_count_ctes(),
    """
    ratios AS (
        SELECT label, term, n,
               ln((n + 1) / (n_tokens + all_terms))
               - ln((sum(n) OVER (PARTITION BY term) - n + 1)
                    / (sum(n) OVER () - n_tokens + all_terms)) AS log_ratio
        FROM (SELECT *, count(DISTINCT term) OVER () AS all_terms FROM term_counts)
        JOIN stats USING (label))""",
    """
    SELECT label,
           row_number() OVER (PARTITION BY label ORDER BY round(log_ratio, 6) DESC, term) AS place,
           term, n, log_ratio
    FROM ratios QUALIFY place <= 20""",
)

CLASS_SIMILARITY = build_query(
    build_count_ctes("corpus", v="taxonomy"),
    """
    shares AS (
        SELECT v, label, term, n / n_tokens AS share FROM term_counts JOIN stats USING (v, label)),
    common AS (
        SELECT v, a.label AS label_a, b.label AS label_b,
               count(*) AS n_shared, fsum(least(a.share, b.share)) AS overlap
        FROM shares a JOIN shares b USING (v, term) WHERE a.label < b.label GROUP BY ALL),
    pairs AS (
        SELECT v, a.label AS label_a, b.label AS label_b FROM stats a JOIN stats b USING (v)
        WHERE a.label < b.label AND a.n_tokens > 0 AND b.n_tokens > 0)""",
    """
    SELECT v AS taxonomy, label_a, label_b,
           coalesce(n_shared, 0) AS n_shared, coalesce(overlap, 0) AS overlap
    FROM pairs LEFT JOIN common USING (v, label_a, label_b)""",
)
