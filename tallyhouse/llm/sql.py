"""DuckDB queries for the corpus reports that can be fully expressed in plain SQL."""

_WORDS_CTE = r"""words AS (
    SELECT row_number() OVER () AS row_key, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

PASSAGE_REMOVALS = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT row_key, start,
           rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST, start) > 1 AS is_repeat
    FROM (SELECT row_key, doc_id, unnest(range(1, len(words) - 18)) AS start,
                 unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
          FROM words)),
removed AS (SELECT DISTINCT row_key, unnest(range(start, start + 20)) AS place FROM windows WHERE is_repeat),
kept AS (
    SELECT row_key, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_key, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
    ANTI JOIN removed USING (row_key, place)
    GROUP BY row_key)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (row_key)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE},
sets AS (
    SELECT row_key,
           list_distinct([concat_ws(' ', words[i:i + 4]) FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingles
    FROM words),
shingles AS (SELECT row_key, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.row_key, b.row_key AS partner
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.row_key, b.row_key, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT row_key, doc_id FROM words
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (row_key))
SELECT words.doc_id,
       (SELECT min(doc_id) FROM reached WHERE reached.row_key = words.row_key) AS class_id,
       (SELECT count(*) - 1 FROM links WHERE links.row_key = words.row_key) AS n_links
FROM words
"""
