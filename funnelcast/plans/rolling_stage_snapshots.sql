-- Stage per pair in 52 overlapping 30-day windows, a week apart.
WITH windows AS (
    SELECT CAST(DATE '2021-08-07' - CAST(7 * n AS INTEGER) AS DATE) AS window_end FROM range(1, 53) t(n)
),
sums AS (
    SELECT window_end, account_id, member_id,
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
    FROM ad_stats_daily JOIN windows ON CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE) BETWEEN window_end - 29 AND window_end
    WHERE member_id IS NOT NULL
    GROUP BY ALL
),
pair_long AS (
    SELECT window_end, account_id, member_id, list_position(['impressions', 'landing_page_clicks', 'other_engagements', 'conversions', 'post_view_conversions', 'post_click_conversions', 'likes', 'comment_likes', 'comments', 'shares', 'follows', 'lead_form_opens', 'leads', 'company_page_clicks'], metric) AS pos, coalesce(v, 0) AS v
    FROM sums UNPIVOT INCLUDE NULLS (v FOR metric IN (impressions, landing_page_clicks, other_engagements, conversions, post_view_conversions, post_click_conversions, likes, comment_likes, comments, shares, follows, lead_form_opens, leads, company_page_clicks))
),
pair_scale AS (
    SELECT window_end, pos, avg(v) AS mean, stddev_samp(v) AS sd FROM pair_long GROUP BY ALL
),
pair_distance AS (
    SELECT l.window_end, l.account_id, l.member_id, c.segment,
        sum(power(CASE WHEN s.sd > 0 THEN (l.v - s.mean) / s.sd ELSE 0 END - c.center[l.pos], 2)) AS d
    FROM pair_long l JOIN pair_scale s USING (window_end, pos) CROSS JOIN segment_centroids c
    GROUP BY ALL
),
pair_stage AS (
    SELECT window_end, account_id, member_id, CAST(arg_min(segment, (round(d, 9), segment)) AS INTEGER) AS segment
    FROM pair_distance GROUP BY ALL
)
SELECT CAST(window_end - 29 AS DATE) AS window_start, window_end, account_id, member_id, segment,
    impressions, landing_page_clicks, other_engagements, conversions, post_view_conversions, post_click_conversions, likes, comment_likes, comments, shares, follows, lead_form_opens, leads, company_page_clicks
FROM sums JOIN pair_stage USING (window_end, account_id, member_id)
