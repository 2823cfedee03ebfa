-- Row count and metric sums over every raw engagement row.
SELECT CAST(count(*) AS BIGINT) AS row_count,
    CAST(sum(landing_page_clicks) AS BIGINT) AS sum_landing_page_clicks,
    CAST(sum(total_engagements) AS BIGINT) AS sum_total_engagements,
    CAST(sum(other_engagements) AS BIGINT) AS sum_other_engagements,
    CAST(sum(likes) AS BIGINT) AS sum_likes,
    CAST(sum(comment_likes) AS BIGINT) AS sum_comment_likes,
    CAST(sum(comments) AS BIGINT) AS sum_comments,
    CAST(sum(shares) AS BIGINT) AS sum_shares,
    CAST(sum(follows) AS BIGINT) AS sum_follows
FROM engagement_daily
