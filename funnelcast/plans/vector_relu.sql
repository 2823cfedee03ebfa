-- Elementwise rectifier of each stored vector.
SELECT vec_id,
    list_transform(embedding, lambda x: CASE WHEN x IS NULL THEN NULL WHEN x > 0 THEN CAST(x AS DOUBLE) ELSE 0.0 END) AS relu
FROM embeddings
