-- Rows and percent of the week's counted rows per week and stage.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
counts AS (SELECT period, segment, CAST(count(*) AS BIGINT) AS rows FROM counted GROUP BY period, segment)
SELECT period, segment, rows, 100.0 * rows / sum(rows) OVER (PARTITION BY period) AS percent FROM counts
