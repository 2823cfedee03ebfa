-- Origin x destination percent grid over stages 0 to 6.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
moves AS (
    SELECT a.account_id, a.member_id, a.period, b.period AS next_period, a.segment AS src, b.segment AS dst
    FROM counted a JOIN counted b
      ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period = a.period + 7
),
counts AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS transitions FROM moves GROUP BY src, dst),
cells AS (SELECT src, dst, 100.0 * transitions / sum(transitions) OVER () AS percent FROM counts)
SELECT src,
    max(CASE WHEN dst = 0 THEN percent END) AS to_0,
    max(CASE WHEN dst = 1 THEN percent END) AS to_1,
    max(CASE WHEN dst = 2 THEN percent END) AS to_2,
    max(CASE WHEN dst = 3 THEN percent END) AS to_3,
    max(CASE WHEN dst = 4 THEN percent END) AS to_4,
    max(CASE WHEN dst = 5 THEN percent END) AS to_5,
    max(CASE WHEN dst = 6 THEN percent END) AS to_6
FROM cells WHERE src BETWEEN 0 AND 6 GROUP BY src
