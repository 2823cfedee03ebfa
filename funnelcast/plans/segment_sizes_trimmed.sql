-- The stage-size table without the row of the largest stage id.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
counts AS (SELECT segment, CAST(count(*) AS BIGINT) AS rows FROM counted GROUP BY segment),
sized AS (SELECT segment, rows, 100.0 * rows / sum(rows) OVER () AS percent FROM counts)
SELECT * FROM sized WHERE segment < (SELECT max(segment) FROM sized)
