"""DuckDB reference implementations of the text queries that can be expressed in SQL, written for simplicity."""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _LOWERCASE_TEMPLATE.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAPS = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0)),
passages AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT row_no, item_id, unnest(range(start, start + width)) AS place FROM passages JOIN windows USING (passage)),
totals AS (
    SELECT row_no, count(DISTINCT place) AS places, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM hits GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (row_no)"""

_LINE_KEY = _LOWERCASE_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
TEXTS_WITHOUT_DUPLICATE_LINES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, {_LINE_KEY} AS line_key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts)),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT row_no) OVER (PARTITION BY line_key) >= 10 AS shared FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (shared) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT shared), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id"""

# Covers every column of the language model query except `score`, which requires the trained model.
UNIGRAM_SCORES = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
        list_append(regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents),
tokens AS (SELECT row_no, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY row_no, doc_id, held_out, n"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20"""
