-- Mean, sample sd, moment skewness and excess kurtosis of price and four transforms.
WITH p AS (SELECT price FROM price_trials WHERE price IS NOT NULL AND price > 0),
t AS (
    SELECT 'raw' AS transform, price AS x FROM p
    UNION ALL SELECT 'sqrt', sqrt(price) FROM p
    UNION ALL SELECT 'log', ln(price) FROM p
    UNION ALL SELECT 'reciprocal', 1.0 / price FROM p
    UNION ALL SELECT 'reciprocal_sqrt', 1.0 / sqrt(price) FROM p
),
m AS (SELECT transform, avg(x) AS mean FROM t GROUP BY transform),
d AS (
    SELECT t.transform, count(*) AS n, m.mean, stddev_samp(t.x) AS sd,
        avg(power(t.x - m.mean, 2)) AS m2, avg(power(t.x - m.mean, 3)) AS m3, avg(power(t.x - m.mean, 4)) AS m4
    FROM t JOIN m USING (transform) GROUP BY t.transform, m.mean
)
SELECT transform, CAST(n AS BIGINT) AS n, mean, sd,
    CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
    CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM d
