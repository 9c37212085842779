WITH usable AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), distances AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_distance(asked.vector, found.vector) AS score
    FROM usable asked JOIN usable found ON len(asked.vector) = len(found.vector) AND asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM distances
QUALIFY rank <= 10
