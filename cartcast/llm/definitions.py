"""DuckDB SQL reference implementations of selected corpus queries, not designed to scale."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, max(list_transform(embedding, lambda x: floor(256 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    GROUP BY vec_id
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
    FROM worded
), members AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc, b.doc AS other
    FROM members AS a JOIN members AS b ON a.shingle = b.shingle AND a.doc != b.doc
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc, doc_id FROM sets
    UNION
    SELECT links.doc, reached.doc_id FROM links JOIN reached ON links.other = reached.doc
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.doc = sets.doc) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc = sets.doc) AS n_links
FROM sets
"""
