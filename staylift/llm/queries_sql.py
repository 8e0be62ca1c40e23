"""DuckDB reference implementations of the corpus jobs that can be expressed in plain SQL."""

_IS_FINITE_SQL = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT row_number() OVER () AS number, vec_id,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings WHERE {_IS_FINITE_SQL}
), scored AS (
    SELECT query.number, query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.number != other.number
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        payload_bytes >= 100 AND row_number() OVER copies > 1 AS revisits,
        first(page_id) OVER copies AS original
    FROM pages WINDOW copies AS (PARTITION BY html ORDER BY page_id)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM payloads
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM vectors one JOIN vectors other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.98
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT partner, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""
