-- Each pair's stage in a week next to its stage seven days later.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
moves AS (
    SELECT a.account_id, a.member_id, a.period, b.period AS next_period, a.segment AS src, b.segment AS dst
    FROM counted a JOIN counted b
      ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period = a.period + 7
),
counts AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS transitions FROM moves GROUP BY src, dst)
SELECT account_id, member_id, period, next_period, src, dst FROM moves
