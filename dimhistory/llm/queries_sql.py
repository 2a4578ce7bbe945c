"""DuckDB reference queries that compute the expected results of the corpus reports."""

_NUMBERED = """
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
)"""

FREQUENT_LINE_REMOVAL = rf"""
WITH {_NUMBERED},
lines AS (
    SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
judged AS (
    SELECT *,
        line_key <> '' AND count(DISTINCT row_no) OVER (PARTITION BY line_key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

REPEATED_PASSAGE_REMOVAL = rf"""
WITH {_NUMBERED},
words AS (
    SELECT row_no, doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM numbered)
),
passages AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *,
        coalesce(width = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM passages
),
covered AS (
    SELECT row_no, word, place,
        bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM numbered LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id
"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {_NUMBERED}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM numbered WINDOW copies AS (PARTITION BY text)
"""
