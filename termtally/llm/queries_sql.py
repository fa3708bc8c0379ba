"""DuckDB reference SQL for the corpus queries. Assumes that document ids are unique."""

NEAR_DEDUP_SQL = r"""
    WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^ \t-\r]+') AS words
        FROM documents),
    occurrences AS (
        SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next, len(words) AS n_words
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle
        FROM occurrences WHERE next IS NOT NULL OR n_words = 1),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes p ON p.doc_id = a JOIN sizes q ON q.doc_id = b
        WHERE 100 * shared >= 80 * (p.n + q.n - shared)),
    reachable AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reachable JOIN links ON a = other)
    SELECT doc_id, coalesce(max(n), 0) AS n_shingles, min(other) AS component_id,
           doc_id = component_id AS kept
    FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

LINE_DEDUP_SQL = r"""
    WITH
    lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    windows AS (
        SELECT doc_id, place, list(line) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS content
        FROM lines),
    later AS (
        SELECT doc_id, place FROM windows
        WHERE len(content) = 3 AND regexp_matches(array_to_string(content, ''), '[^ \t\r]')
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 3)) AS place, true AS gone FROM later)
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text,
           count(*) AS n_lines, count(gone) AS n_removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""
