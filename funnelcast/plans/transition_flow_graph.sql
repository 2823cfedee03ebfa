-- Per hub stage and direction, linked stages numbered from 1 in stage order with move counts.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
moves AS (
    SELECT a.account_id, a.member_id, a.period, b.period AS next_period, a.segment AS src, b.segment AS dst
    FROM counted a JOIN counted b
      ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period = a.period + 7
),
counts AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS transitions FROM moves GROUP BY src, dst),
links AS (
    SELECT src AS hub, 'out' AS direction, dst AS stage, transitions FROM counts WHERE src <> dst
    UNION ALL
    SELECT dst AS hub, 'in' AS direction, src AS stage, transitions FROM counts WHERE src <> dst
)
SELECT hub, direction, CAST(row_number() OVER (PARTITION BY hub, direction ORDER BY stage) AS INTEGER) AS node_index,
    stage, transitions AS value
FROM links
