"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
places AS (SELECT is_item, id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
runs AS (
    SELECT is_item, id, n, place, width, array_to_string(ahead[:width], ' ') AS phrase
    FROM (SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                                     ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead FROM places), widths
    WHERE place + width <= n),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM runs doc JOIN runs item USING (phrase)
    WHERE NOT doc.is_item AND item.is_item AND item.width = least(item.n, 13)),
counted AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN counted USING (id) WHERE NOT is_item
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id != other.vec_id WHERE query.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
