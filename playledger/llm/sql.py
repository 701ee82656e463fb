"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Text windows are matched by brute force."""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_page, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_page, NULL) AS refers_to, NULL::VARCHAR AS error
FROM payloads
"""

REPEATED_PASSAGES = """
WITH octets AS (
    SELECT doc_id, unnest(pairs) AS octet, generate_subscripts(pairs, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)
), windows AS (
    SELECT doc_id, place, digits[2 * place - 1 : 2 * place + 98] AS content
    FROM (
        SELECT doc_id, encode(hex(encode(text))) AS digits, unnest(range(1, strlen(text) - 48)) AS place FROM documents
    )
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), judged AS (
    SELECT o.doc_id, o.place, o.octet, coalesce(o.place - r.place < 50, false) AS removed
    FROM octets o ASOF LEFT JOIN repeats r ON o.doc_id = r.doc_id AND o.place >= r.place
), edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(octet, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, words[place : place + size - 1] AS content
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)
), stretches AS (
    SELECT doc_id, place, size, words[place : place + size - 1] AS content
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
    )
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM stretches JOIN windows USING (content)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
