WITH vector AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS parts
    FROM embeddings
    WHERE len([1 FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.parts, other.parts)::BIGINT AS score
    FROM vector AS query JOIN vector AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
QUALIFY rank <= 5
