"""Brute-force (all-pairs) reference versions of the corpus queries expressible in DuckDB SQL."""

_VECTORS = """vectors AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0)"""

_REACHED = """reached(id, other) AS (
    FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON r.other = l.id),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE {_VECTORS},
links AS (
    SELECT a.id, b.id AS other FROM vectors a JOIN vectors b ON a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95),
{_REACHED}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
       coalesce(c.component_id, vec_id) AS component_id,
       coalesce(c.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components c ON id = vec_id"""

EMBEDDING_NEIGHBOURS = f"""
WITH {_VECTORS},
scored AS (
    SELECT q.id AS query_id, c.id AS vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM vectors q JOIN vectors c ON q.id <> c.id WHERE q.id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places QUALIFY place <= greatest(length - 4, 1)),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.id, other
    FROM shared JOIN sizes a ON a.id = shared.id JOIN sizes b ON b.id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)),
{_REACHED}
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, coalesce(component_id, id) AS component_id
FROM texts LEFT JOIN sizes USING (id) LEFT JOIN components USING (id)"""
