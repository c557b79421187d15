"""DuckDB equivalents of the corpus queries expressible in SQL. Document ids must be unique."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_WORD_RUNS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 20 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
        whole AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
