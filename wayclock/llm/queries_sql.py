"""Brute-force DuckDB reference queries used to verify two of the reports in tests."""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item_id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items
), doc_windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ')
            FOR i IN range(len(words) - width + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM items)
), occurrences AS (
    SELECT doc_id, item_id, width, d.place, d.place - i.place AS shift,
        d.place - dense_rank() OVER (PARTITION BY doc_id, item_id, shift ORDER BY d.place) AS run
    FROM doc_windows d JOIN item_windows i USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM occurrences)
    GROUP BY doc_id
), runs AS (
    SELECT doc_id, max(place + width) - min(place) AS length
    FROM occurrences GROUP BY doc_id, item_id, shift, run
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
    (SELECT coalesce(max(length), 0) FROM runs WHERE runs.doc_id = docs.doc_id) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)
"""
