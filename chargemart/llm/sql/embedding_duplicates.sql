-- Each vector's links at a cosine of 0.95 or more, and the least id that they reach.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT own.vec_id, other.vec_id AS other_id
    FROM usable own
    JOIN usable other ON own.vec_id <> other.vec_id AND list_cosine_similarity(own.vector, other.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT reached.vec_id, other_id FROM reached JOIN links ON links.vec_id = reached_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(reached_id) AS component_id,
    vec_id = min(reached_id) AS kept
FROM reached
GROUP BY vec_id
