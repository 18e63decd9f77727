"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

LICENSE_FAMILY_PLACES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
following AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(
        [array_to_string(words[i + 1 : i + 4], ' ') || ' ' FOR i IN range(len(words))]) AS ahead
    FROM worded
),
places AS (
    SELECT doc_id, place, label FROM following JOIN (VALUES
        ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
        ('cc by ', 'cc-by'), ('mit license ', 'mit')) names(phrase, label)
    ON starts_with(ahead, phrase)
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

_WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+')"

BENCHMARK_CONTAMINATION = f"""
WITH item_shingles AS (
    SELECT DISTINCT item_id, width, unnest([
        array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS shingle
    FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 5) AS width FROM benchmark)
    WHERE width > 0
),
held AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents),
         (SELECT DISTINCT width FROM item_shingles)
),
matches AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM item_shingles)
        USING (shingle)
    GROUP BY doc_id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(m.containment) > 0 AS contaminated,
       coalesce(max(m.containment), 0) AS containment,
       coalesce(list(struct_pack(item_id, containment := m.containment) ORDER BY item_id)
           FILTER (m.containment IS NOT NULL), []) AS items
FROM documents LEFT JOIN matches m USING (doc_id) GROUP BY doc_id
"""

BM25_TOP_K = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
corpus AS (SELECT count(*) AS n, avg(len(words)) AS mean_length FROM worded),
postings AS (
    SELECT doc_id, size, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS term FROM worded)
    GROUP BY doc_id, size, term
),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, round(sum(
        ln(1 + (n - d.df + 0.5) / (d.df + 0.5))
        * d.tf * 2.2 / (d.tf + 1.2 * (0.25 + 0.75 * d.size / mean_length))), 6) AS score
    FROM postings q JOIN postings d USING (term), corpus
    WHERE q.doc_id % 20 = 0 GROUP BY 1, 2
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""

SUBSTRING_DEDUP = r"""
WITH words AS (
    SELECT doc_id, unnest(range(len(listed))) AS place, unnest(listed) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents)
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS goes
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
