-- Rows, late rows (over 48 hours after the partition hour ended) and the worst delay per event date.
WITH valid AS (
    SELECT
        CAST(strptime(substr(date_partition, 1, 10), '%Y-%m-%d') AS DATE) AS event_date,
        (epoch_us(received_at) - epoch_us(CAST(strptime(date_partition, '%Y-%m-%d-%H') AS TIMESTAMP) + INTERVAL 1 HOUR)) / 3600000000.0 AS delay
    FROM engagement_daily
    WHERE coalesce(regexp_full_match(date_partition, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(date_partition, 1, 10), '%Y-%m-%d') IS NOT NULL AND TRY_CAST(substr(date_partition, 12, 2) AS INTEGER) <= 23, false)
)
SELECT event_date, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE delay > 48) AS BIGINT) AS late_rows,
    max(delay) AS max_delay_hours
FROM valid GROUP BY event_date
