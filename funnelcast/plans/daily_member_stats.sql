-- Daily per-pair sums of the fourteen ad statistics.
SELECT CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE) AS stat_date, account_id, member_id,
    CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(landing_page_clicks) AS BIGINT) AS landing_page_clicks,
        CAST(sum(other_engagements) AS BIGINT) AS other_engagements,
        CAST(sum(conversions) AS BIGINT) AS conversions,
        CAST(sum(post_view_conversions) AS BIGINT) AS post_view_conversions,
        CAST(sum(post_click_conversions) AS BIGINT) AS post_click_conversions,
        CAST(sum(likes) AS BIGINT) AS likes,
        CAST(sum(comment_likes) AS BIGINT) AS comment_likes,
        CAST(sum(comments) AS BIGINT) AS comments,
        CAST(sum(shares) AS BIGINT) AS shares,
        CAST(sum(follows) AS BIGINT) AS follows,
        CAST(sum(lead_form_opens) AS BIGINT) AS lead_form_opens,
        CAST(sum(leads) AS BIGINT) AS leads,
        CAST(sum(company_page_clicks) AS BIGINT) AS company_page_clicks
FROM ad_stats_daily
GROUP BY ALL
