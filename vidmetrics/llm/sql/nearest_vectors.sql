WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.value * v.value)::BIGINT AS score
    FROM components q JOIN components v USING (dimension)
    WHERE q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
    GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
