-- Rows and percent of counted snapshot rows per stage.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
counts AS (SELECT segment, CAST(count(*) AS BIGINT) AS rows FROM counted GROUP BY segment)
SELECT segment, rows, 100.0 * rows / sum(rows) OVER () AS percent FROM counts
