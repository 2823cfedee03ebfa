-- Daily stages of each pair against the stage of the month that holds the day.
WITH days AS (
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
    WHERE member_id IS NOT NULL AND CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE) IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT date_trunc('month', CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE)) AS month, account_id, member_id,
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
    WHERE member_id IS NOT NULL AND CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE) IS NOT NULL
    GROUP BY ALL
),
daily_long AS (
    SELECT stat_date, account_id, member_id, list_position(['impressions', 'landing_page_clicks', 'other_engagements', 'conversions', 'post_view_conversions', 'post_click_conversions', 'likes', 'comment_likes', 'comments', 'shares', 'follows', 'lead_form_opens', 'leads', 'company_page_clicks'], metric) AS pos, coalesce(v, 0) AS v
    FROM days UNPIVOT INCLUDE NULLS (v FOR metric IN (impressions, landing_page_clicks, other_engagements, conversions, post_view_conversions, post_click_conversions, likes, comment_likes, comments, shares, follows, lead_form_opens, leads, company_page_clicks))
),
daily_scale AS (
    SELECT stat_date, pos, avg(v) AS mean, stddev_samp(v) AS sd FROM daily_long GROUP BY ALL
),
daily_distance AS (
    SELECT l.stat_date, l.account_id, l.member_id, c.segment,
        sum(power(CASE WHEN s.sd > 0 THEN (l.v - s.mean) / s.sd ELSE 0 END - c.center[l.pos], 2)) AS d
    FROM daily_long l JOIN daily_scale s USING (stat_date, pos) CROSS JOIN segment_centroids c
    GROUP BY ALL
),
daily_stage AS (
    SELECT stat_date, account_id, member_id, CAST(arg_min(segment, (round(d, 9), segment)) AS INTEGER) AS segment
    FROM daily_distance GROUP BY ALL
),
monthly_long AS (
    SELECT month, account_id, member_id, list_position(['impressions', 'landing_page_clicks', 'other_engagements', 'conversions', 'post_view_conversions', 'post_click_conversions', 'likes', 'comment_likes', 'comments', 'shares', 'follows', 'lead_form_opens', 'leads', 'company_page_clicks'], metric) AS pos, coalesce(v, 0) AS v
    FROM months UNPIVOT INCLUDE NULLS (v FOR metric IN (impressions, landing_page_clicks, other_engagements, conversions, post_view_conversions, post_click_conversions, likes, comment_likes, comments, shares, follows, lead_form_opens, leads, company_page_clicks))
),
monthly_scale AS (
    SELECT month, pos, avg(v) AS mean, stddev_samp(v) AS sd FROM monthly_long GROUP BY ALL
),
monthly_distance AS (
    SELECT l.month, l.account_id, l.member_id, c.segment,
        sum(power(CASE WHEN s.sd > 0 THEN (l.v - s.mean) / s.sd ELSE 0 END - c.center[l.pos], 2)) AS d
    FROM monthly_long l JOIN monthly_scale s USING (month, pos) CROSS JOIN segment_centroids c
    GROUP BY ALL
),
monthly_stage AS (
    SELECT month, account_id, member_id, CAST(arg_min(segment, (round(d, 9), segment)) AS INTEGER) AS segment
    FROM monthly_distance GROUP BY ALL
)
SELECT d.segment AS day_segment, m.segment AS month_segment, count(*) AS pair_days,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY d.segment) AS percent
FROM daily_stage d
JOIN monthly_stage m ON m.account_id = d.account_id AND m.member_id = d.member_id
    AND m.month = date_trunc('month', d.stat_date)
GROUP BY d.segment, m.segment
