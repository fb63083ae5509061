WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS is_alike,
           list_inner_product(a.vector, r.vector)::BIGINT AS score
    FROM usable AS a JOIN usable AS r ON a.vec_id <> r.vec_id
    WHERE a.vec_id % 100 = 0
),
positives AS (
    SELECT * FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id,
       p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER AS rank,
       n.vec_id AS negative_id,
       p.score AS positive_score,
       n.score AS negative_score
FROM positives AS p JOIN scores AS n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
