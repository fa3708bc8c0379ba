"""DuckDB reference SQL for the corpus queries."""

from termtally.plans.common_sql import (
    LINE_TOKENS,
    IS_LISTED,
    WORD_TOKENS,
    build_split_sql,
    build_query,
)

SPLIT_CORPUS = build_query(f"""
    SELECT file_path, taxonomy, label, split, content
    FROM {build_split_sql("listed_corpus", "taxonomy, label", "doc_key")}""")

PACK_CORPUS = build_query(
    "SELECT file_path, taxonomy, label, content, strlen(content) AS n_bytes FROM corpus"
)

PACK_SEQUENCE_FILES = PACK_CORPUS

SCAN_MANIFEST = build_query("""
    SELECT file_path, status, taxonomy, label, doc_key,
           if(status = 'document', file_path IN (SELECT file_path FROM listed_corpus), NULL)
               AS listed
    FROM files LEFT JOIN corpus USING (file_path)""")

SCAN_TOKEN_LINES = build_query(
    "SELECT file_path, label, unnest(tokens) AS term FROM listed_corpus"
)

SCAN_DOCUMENTS = build_query(
    "SELECT file_path, taxonomy, label, tokens FROM listed_corpus"
)

CORPUS_PROFILE = build_query(
    """
    terms AS (
        SELECT taxonomy, label, term, count(*) AS n
        FROM (SELECT taxonomy, label, unnest(tokens) AS term FROM corpus) GROUP BY ALL),
    vocabularies AS (
        SELECT taxonomy, label, count(*) AS n_terms, count(*) FILTER (n = 1) AS n_once
        FROM terms GROUP BY ALL),
    sizes AS (
        SELECT taxonomy, label,
               bool_or(file_path IN (SELECT file_path FROM listed_corpus)) AS listed,
               count(*) AS n_docs, count(*) FILTER (len(tokens) = 0) AS n_empty,
               sum(len(tokens))::BIGINT AS n_tokens, max(len(tokens)) AS max_tokens
        FROM corpus GROUP BY taxonomy, label)""",
    """
    SELECT taxonomy, label, listed, n_docs, n_empty, n_tokens,
           coalesce(n_terms, 0) AS n_terms, coalesce(n_once, 0) AS n_once, max_tokens,
           n_docs / sum(n_docs) OVER (PARTITION BY taxonomy) AS doc_share
    FROM sizes LEFT JOIN vocabularies USING (taxonomy, label)""",
)

LABEL_FROM_PATH = build_query("SELECT file_path, parts[-2] AS label FROM files")

SELECT_CLASSES = f"SELECT doc_id, label, content FROM train_docs WHERE {IS_LISTED}"

TOKENIZE = f"SELECT doc_id, {WORD_TOKENS} AS tokens FROM documents"

SKIP_FIRST_TOKEN = (
    f"SELECT doc_id, label, ({LINE_TOKENS})[2:] AS tokens FROM train_docs"
)

STRATIFIED_SPLIT = f"SELECT doc_id, label, split FROM {build_split_sql('train_docs')}"

WRITE_SPLIT = (
    f"SELECT doc_id, label, content, split FROM {build_split_sql('train_docs')}"
)

SPLIT_SUMMARY = build_query("""
    SELECT label, count(*) FILTER (side = 'train') AS n_train,
           count(*) FILTER (side = 'test') AS n_test, count(*) - count(DISTINCT doc_id) AS n_both,
           n_train / count(*) AS train_share
    FROM (SELECT *, 'train' AS side FROM train UNION ALL SELECT *, 'test' FROM labelled_test)
    GROUP BY label""")
