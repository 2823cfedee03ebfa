-- Count, missing count, five-number summary (linear interpolation) and mean of price.
SELECT CAST(count(price) AS BIGINT) AS n,
    CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS nulls,
    min(price) AS min,
    quantile_cont(price, 0.25) AS q1,
    quantile_cont(price, 0.5) AS median,
    avg(price) AS mean,
    quantile_cont(price, 0.75) AS q3,
    max(price) AS max
FROM price_trials
