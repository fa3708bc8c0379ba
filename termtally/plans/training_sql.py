"""DuckDB SQL for the expected results of the training queries."""

from termtally.plans.common_sql import (
    COMPAT,
    DOCUMENTED,
    IS_LISTED,
    build_count_ctes,
    build_query,
)
from termtally.plans.text_models_sql import SELECT_NUMBERED_LINES, TEXT_ENTRY_CTES

_LISTED_COMPAT_COUNT_CTES = build_count_ctes(f"train WHERE {IS_LISTED}", "tokens[2:]")

_SELECT_COUNTS_WITH_TOTALS = """
    SELECT label, term, n, n_docs, n_tokens, n_terms FROM term_counts JOIN stats USING (label)"""

_SELECT_LIKELIHOODS = """
    SELECT label, term, (n + 1) / denominator AS likelihood, 1 / denominator AS unseen_likelihood
    FROM lookup JOIN candidates USING (label)"""

TRAIN_TEXT_MODEL = build_query(
    build_count_ctes("listed_corpus WHERE taxonomy = 'region'", "tokens[2:]"),
    TEXT_ENTRY_CTES,
    SELECT_NUMBERED_LINES,
)

TRAIN_DOCUMENTED_MODEL = build_query(build_count_ctes(), _SELECT_COUNTS_WITH_TOTALS)

RESUME_TRAINING = build_query(
    _LISTED_COMPAT_COUNT_CTES, "SELECT label, n_docs, n_terms, n_tokens FROM stats"
)

TRAIN = build_query(build_count_ctes(tokens="tokens[2:]"), _SELECT_COUNTS_WITH_TOTALS)

CLASS_DOC_COUNTS = build_query(
    "SELECT label, count(*) AS n_docs FROM train GROUP BY label"
)

CLASS_TERM_COUNTS = build_query(
    build_count_ctes(), "SELECT label, term, n FROM term_counts"
)

CLASS_TOKEN_TOTALS = build_query(
    build_count_ctes(), "SELECT label, n_tokens FROM stats WHERE n_tokens > 0"
)

CLASS_VOCAB_SIZES = build_query(
    build_count_ctes(), "SELECT label, n_terms FROM stats WHERE n_tokens > 0"
)

TOTAL_DOCS = "SELECT count(label) AS total_docs FROM train_docs"

INDEX_LABELS = build_query("""
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_index
    FROM train GROUP BY label""")

CLASS_STATS = build_query(
    build_count_ctes(),
    """
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_index, n_docs, n_tokens, n_terms
    FROM stats""",
)

CLASS_PRIORS = build_query(
    build_count_ctes(f"train WHERE {IS_LISTED}"),
    "SELECT label, n_docs, total_docs, n_docs / total_docs AS prior, log_prior FROM stats",
)

COLLAPSE_HYPHEN_TERMS = build_query(
    build_count_ctes(tokens="tokens[2:]"),
    """
    SELECT label, split_part(whole, '-', 1) AS term, max(whole) AS source_term,
           arg_max(occurrences, whole) AS n, count(*) AS n_sources,
           (sum(occurrences) - arg_max(occurrences, whole))::BIGINT AS n_lost
    FROM (SELECT label, term AS whole, n AS occurrences FROM term_counts) GROUP BY 1, 2""",
)

TERM_LIKELIHOODS = build_query(build_count_ctes(), DOCUMENTED, _SELECT_LIKELIHOODS)

TERM_LIKELIHOODS_COMPAT = build_query(
    _LISTED_COMPAT_COUNT_CTES, COMPAT, _SELECT_LIKELIHOODS
)
