-- For each pair-week and stage, whether the pair is in that stage in any later week.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
stages AS (SELECT DISTINCT segment AS dst FROM counted),
later AS (
    SELECT DISTINCT a.account_id, a.member_id, a.period, b.segment AS dst
    FROM counted a JOIN counted b
      ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period > a.period
)
SELECT c.account_id, c.member_id, c.period, c.segment AS src, s.dst,
    CAST(CASE WHEN l.dst IS NULL THEN 0 ELSE 1 END AS INTEGER) AS reached
FROM counted c CROSS JOIN stages s
LEFT JOIN later l ON l.account_id = c.account_id AND l.member_id = c.member_id AND l.period = c.period AND l.dst = s.dst
