WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id, list_distance(asked.vector, offered.vector) AS score
    FROM usable AS asked
    JOIN usable AS offered ON offered.vec_id <> asked.vec_id AND len(offered.vector) = len(asked.vector)
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
