-- Sturges histogram of price: equal-width bins closed on the right, the first also holding the minimum.
WITH v AS (SELECT price AS x FROM price_trials WHERE price IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, CAST(ceil(log2(count(*)) + 1) AS INTEGER) AS k FROM v),
bins AS (
    SELECT CAST(i AS INTEGER) AS bin,
        s.lo + (i - 1) * ((s.hi - s.lo) / s.k) AS lower,
        CASE WHEN i = s.k THEN s.hi ELSE s.lo + i * ((s.hi - s.lo) / s.k) END AS upper
    FROM s, range(1, s.k + 1) AS r(i)
)
SELECT b.bin, b.lower, b.upper,
    CAST(count(v.x) AS BIGINT) AS rows
FROM bins b LEFT JOIN v ON (v.x > b.lower AND v.x <= b.upper) OR (b.bin = 1 AND v.x = b.lower)
GROUP BY b.bin, b.lower, b.upper
