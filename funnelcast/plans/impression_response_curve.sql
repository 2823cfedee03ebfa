WITH days AS (
    SELECT
        member_id,
        date_partition,
        sum(coalesce(impressions, 0)) AS impressions,
        sum(coalesce(landing_page_clicks, 0)) + sum(coalesce(other_engagements, 0)) + sum(coalesce(conversions, 0))
            + sum(coalesce(post_view_conversions, 0)) + sum(coalesce(post_click_conversions, 0)) + sum(coalesce(likes, 0))
            + sum(coalesce(comment_likes, 0)) + sum(coalesce(comments, 0)) + sum(coalesce(shares, 0))
            + sum(coalesce(follows, 0)) + sum(coalesce(lead_form_opens, 0)) + sum(coalesce(leads, 0))
            + sum(coalesce(company_page_clicks, 0)) AS responses
    FROM ad_stats_daily
    WHERE member_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT a.member_id, a.date_partition, a.impressions, a.responses, coalesce(sum(b.impressions), 0) AS impressions_before
    FROM days a
    LEFT JOIN days b ON a.member_id = b.member_id AND b.date_partition < a.date_partition
    GROUP BY ALL
)
SELECT
    CAST(impressions_before AS bigint) AS impressions_before,
    count(*) AS member_days,
    count(*) FILTER (responses > 0) AS engaged_days,
    100.0 * count(*) FILTER (responses > 0) / count(*) AS percent
FROM earlier
WHERE impressions > 0
GROUP BY 1
