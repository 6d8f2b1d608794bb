"""Brute-force DuckDB reference SQL for the queries that have an exact expected result."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_DOC_WINDOW_SQL = "PARTITION BY doc_id ORDER BY place ROWS BETWEEN"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ({_DOC_WINDOW_SQL} CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, 'ok' AS status
FROM originals
"""

TOP_K_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
),
scored AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

WORDS_AFTER_SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format(text="coalesce(text, '')")} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ({_DOC_WINDOW_SQL} CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
),
judged AS (
    SELECT doc_id, place, word, place + 49 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER ({_DOC_WINDOW_SQL} 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_FILTER_RESULTS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format(text="body")} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (SELECT *, string_agg(word, ' ') OVER ({_DOC_WINDOW_SQL} CURRENT ROW AND 2 FOLLOWING) AS triple FROM placed),
judged AS (
    SELECT *, place + 2 <= n AND count(*) OVER (PARTITION BY doc_id, triple) > 1 AS repeats,
           count(*) OVER (PARTITION BY doc_id, word) AS uses
    FROM triples
),
covered AS (SELECT *, bool_or(repeats) OVER ({_DOC_WINDOW_SQL} 2 PRECEDING AND CURRENT ROW) AS repeated FROM judged),
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars, max(uses) AS top_uses,
           count(*) FILTER (repeated) AS n_repeat_words, count(*) FILTER (regexp_matches(word, '\pL')) AS lettered
    FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
),
lines AS (
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
by_line AS (
    SELECT doc_id, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (regexp_matches(line, '^[ \t]*[-*•‣◦] ')) AS bullets,
           count(*) FILTER (regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')) AS ellipses
    FROM texts LEFT JOIN lines USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
       AND 10 * n_dup_lines <= 3 * n_lines AND 10 * top_uses <= 3 * n_words AND 10 * lettered >= 8 * n_words
       AND 2 * len(regexp_extract_all(body, '\p{{Lu}}')) <= len(regexp_extract_all(body, '\pL'))
       AND 10 * bullets <= 9 * n_lines AND 10 * ellipses <= 3 * n_lines AND body NOT ILIKE '%lorem ipsum%' AS kept
FROM texts JOIN by_word USING (doc_id) JOIN by_line USING (doc_id)
"""
