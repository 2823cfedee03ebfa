-- On-time rows per partition hour and objective, with metric sums; rows over a week after the hour ended are late.
WITH valid AS (
    SELECT *, CAST(strptime(date_partition, '%Y-%m-%d-%H') AS TIMESTAMP) AS hour_start
    FROM engagement_daily
    WHERE coalesce(regexp_full_match(date_partition, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(substr(date_partition, 1, 10), '%Y-%m-%d') IS NOT NULL
        AND TRY_CAST(substr(date_partition, 12, 2) AS INTEGER) <= 23, false)
)
SELECT hour_start, objective, CAST(count(*) AS BIGINT) AS rows,
    CAST(sum(landing_page_clicks) AS BIGINT) AS landing_page_clicks,
    CAST(sum(total_engagements) AS BIGINT) AS total_engagements,
    CAST(sum(other_engagements) AS BIGINT) AS other_engagements,
    CAST(sum(likes) AS BIGINT) AS likes,
    CAST(sum(comment_likes) AS BIGINT) AS comment_likes,
    CAST(sum(comments) AS BIGINT) AS comments,
    CAST(sum(shares) AS BIGINT) AS shares,
    CAST(sum(follows) AS BIGINT) AS follows
FROM valid
WHERE CAST(received_at AS TIMESTAMP) <= hour_start + INTERVAL 1 HOUR + INTERVAL 7 DAY
GROUP BY hour_start, objective
