-- Weekly support-weighted precision, recall and F-score of predicting no stage change.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
moves AS (
    SELECT a.account_id, a.member_id, a.period, b.period AS next_period, a.segment AS src, b.segment AS dst
    FROM counted a JOIN counted b
      ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period = a.period + 7
),
counts AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS transitions FROM moves GROUP BY src, dst),
per_class AS (
    SELECT period, c,
        sum(predicted) AS predicted, sum(labelled) AS labelled, sum(tp) AS tp
    FROM (
        SELECT period, src AS c, 1 AS predicted, 0 AS labelled, CASE WHEN src = dst THEN 1 ELSE 0 END AS tp FROM moves
        UNION ALL
        SELECT period, dst AS c, 0, 1, 0 FROM moves
    ) GROUP BY period, c
),
scored AS (
    SELECT period, labelled,
        CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS p,
        CASE WHEN labelled = 0 THEN 0.0 ELSE tp / labelled END AS r
    FROM per_class
)
SELECT period, CAST(sum(labelled) AS BIGINT) AS cases,
    100.0 * sum(p * labelled) / sum(labelled) AS precision,
    100.0 * sum(r * labelled) / sum(labelled) AS recall,
    100.0 * sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END * labelled) / sum(labelled) AS f_score
FROM scored GROUP BY period
