-- Affine score of each stored vector: weights repeating 2, 3 from position 1, bias 4.
SELECT vec_id,
    CASE WHEN embedding IS NULL THEN NULL ELSE
        coalesce(list_sum(list_transform(embedding,
            lambda x, i: coalesce(CAST(x AS DOUBLE) * CASE WHEN i % 2 = 1 THEN 2.0 ELSE 3.0 END, 0.0))), 0.0) + 4.0
    END AS score
FROM embeddings
