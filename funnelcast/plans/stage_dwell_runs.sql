-- Runs of consecutive weeks pairs spent in one stage, counted per stage and run length.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
flagged AS (
    SELECT account_id, member_id, period, segment,
        CASE WHEN lag(period) OVER w IS NULL
               OR lag(period) OVER w <> period - 7
               OR lag(segment) OVER w <> segment THEN 1 ELSE 0 END AS starts
    FROM counted
    WINDOW w AS (PARTITION BY account_id, member_id ORDER BY period)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY account_id, member_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
),
runs AS (
    SELECT account_id, member_id, run, any_value(segment) AS segment, count(*) AS weeks
    FROM numbered GROUP BY account_id, member_id, run
)
SELECT segment, CAST(weeks AS INTEGER) AS weeks, CAST(count(*) AS BIGINT) AS runs
FROM runs GROUP BY segment, weeks
