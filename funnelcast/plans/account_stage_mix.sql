-- Members per stage and their share of the account's pairs, per account and week.
WITH rollup AS (
    SELECT CAST(DATE '2020-08-01' + 7 * CAST(floor(datediff('day', DATE '2020-08-01', CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE)) / 7) AS INTEGER) AS DATE) AS period_start, account_id, member_id,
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
    WHERE member_id IS NOT NULL
    GROUP BY ALL
),
stats AS (
    SELECT period_start,
        avg(CAST(coalesce(impressions, 0) AS DOUBLE)) AS mean_impressions, stddev_samp(CAST(coalesce(impressions, 0) AS DOUBLE)) AS sd_impressions,
        avg(CAST(coalesce(landing_page_clicks, 0) AS DOUBLE)) AS mean_landing_page_clicks, stddev_samp(CAST(coalesce(landing_page_clicks, 0) AS DOUBLE)) AS sd_landing_page_clicks,
        avg(CAST(coalesce(other_engagements, 0) AS DOUBLE)) AS mean_other_engagements, stddev_samp(CAST(coalesce(other_engagements, 0) AS DOUBLE)) AS sd_other_engagements,
        avg(CAST(coalesce(conversions, 0) AS DOUBLE)) AS mean_conversions, stddev_samp(CAST(coalesce(conversions, 0) AS DOUBLE)) AS sd_conversions,
        avg(CAST(coalesce(post_view_conversions, 0) AS DOUBLE)) AS mean_post_view_conversions, stddev_samp(CAST(coalesce(post_view_conversions, 0) AS DOUBLE)) AS sd_post_view_conversions,
        avg(CAST(coalesce(post_click_conversions, 0) AS DOUBLE)) AS mean_post_click_conversions, stddev_samp(CAST(coalesce(post_click_conversions, 0) AS DOUBLE)) AS sd_post_click_conversions,
        avg(CAST(coalesce(likes, 0) AS DOUBLE)) AS mean_likes, stddev_samp(CAST(coalesce(likes, 0) AS DOUBLE)) AS sd_likes,
        avg(CAST(coalesce(comment_likes, 0) AS DOUBLE)) AS mean_comment_likes, stddev_samp(CAST(coalesce(comment_likes, 0) AS DOUBLE)) AS sd_comment_likes,
        avg(CAST(coalesce(comments, 0) AS DOUBLE)) AS mean_comments, stddev_samp(CAST(coalesce(comments, 0) AS DOUBLE)) AS sd_comments,
        avg(CAST(coalesce(shares, 0) AS DOUBLE)) AS mean_shares, stddev_samp(CAST(coalesce(shares, 0) AS DOUBLE)) AS sd_shares,
        avg(CAST(coalesce(follows, 0) AS DOUBLE)) AS mean_follows, stddev_samp(CAST(coalesce(follows, 0) AS DOUBLE)) AS sd_follows,
        avg(CAST(coalesce(lead_form_opens, 0) AS DOUBLE)) AS mean_lead_form_opens, stddev_samp(CAST(coalesce(lead_form_opens, 0) AS DOUBLE)) AS sd_lead_form_opens,
        avg(CAST(coalesce(leads, 0) AS DOUBLE)) AS mean_leads, stddev_samp(CAST(coalesce(leads, 0) AS DOUBLE)) AS sd_leads,
        avg(CAST(coalesce(company_page_clicks, 0) AS DOUBLE)) AS mean_company_page_clicks, stddev_samp(CAST(coalesce(company_page_clicks, 0) AS DOUBLE)) AS sd_company_page_clicks
    FROM rollup GROUP BY period_start
),
scored AS (
    SELECT r.*, [
        CASE WHEN s.sd_impressions IS NULL OR s.sd_impressions = 0 THEN 0.0 ELSE (coalesce(r.impressions, 0) - s.mean_impressions) / s.sd_impressions END,
        CASE WHEN s.sd_landing_page_clicks IS NULL OR s.sd_landing_page_clicks = 0 THEN 0.0 ELSE (coalesce(r.landing_page_clicks, 0) - s.mean_landing_page_clicks) / s.sd_landing_page_clicks END,
        CASE WHEN s.sd_other_engagements IS NULL OR s.sd_other_engagements = 0 THEN 0.0 ELSE (coalesce(r.other_engagements, 0) - s.mean_other_engagements) / s.sd_other_engagements END,
        CASE WHEN s.sd_conversions IS NULL OR s.sd_conversions = 0 THEN 0.0 ELSE (coalesce(r.conversions, 0) - s.mean_conversions) / s.sd_conversions END,
        CASE WHEN s.sd_post_view_conversions IS NULL OR s.sd_post_view_conversions = 0 THEN 0.0 ELSE (coalesce(r.post_view_conversions, 0) - s.mean_post_view_conversions) / s.sd_post_view_conversions END,
        CASE WHEN s.sd_post_click_conversions IS NULL OR s.sd_post_click_conversions = 0 THEN 0.0 ELSE (coalesce(r.post_click_conversions, 0) - s.mean_post_click_conversions) / s.sd_post_click_conversions END,
        CASE WHEN s.sd_likes IS NULL OR s.sd_likes = 0 THEN 0.0 ELSE (coalesce(r.likes, 0) - s.mean_likes) / s.sd_likes END,
        CASE WHEN s.sd_comment_likes IS NULL OR s.sd_comment_likes = 0 THEN 0.0 ELSE (coalesce(r.comment_likes, 0) - s.mean_comment_likes) / s.sd_comment_likes END,
        CASE WHEN s.sd_comments IS NULL OR s.sd_comments = 0 THEN 0.0 ELSE (coalesce(r.comments, 0) - s.mean_comments) / s.sd_comments END,
        CASE WHEN s.sd_shares IS NULL OR s.sd_shares = 0 THEN 0.0 ELSE (coalesce(r.shares, 0) - s.mean_shares) / s.sd_shares END,
        CASE WHEN s.sd_follows IS NULL OR s.sd_follows = 0 THEN 0.0 ELSE (coalesce(r.follows, 0) - s.mean_follows) / s.sd_follows END,
        CASE WHEN s.sd_lead_form_opens IS NULL OR s.sd_lead_form_opens = 0 THEN 0.0 ELSE (coalesce(r.lead_form_opens, 0) - s.mean_lead_form_opens) / s.sd_lead_form_opens END,
        CASE WHEN s.sd_leads IS NULL OR s.sd_leads = 0 THEN 0.0 ELSE (coalesce(r.leads, 0) - s.mean_leads) / s.sd_leads END,
        CASE WHEN s.sd_company_page_clicks IS NULL OR s.sd_company_page_clicks = 0 THEN 0.0 ELSE (coalesce(r.company_page_clicks, 0) - s.mean_company_page_clicks) / s.sd_company_page_clicks END
    ] AS z
    FROM rollup r JOIN stats s USING (period_start)
),
dist AS (
    SELECT s.period_start, s.account_id, s.member_id, c.segment,
        list_sum(list_transform(list_zip(s.z, c.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d
    FROM scored s CROSS JOIN segment_centroids c
),
best AS (
    SELECT period_start, account_id, member_id, segment FROM (
        SELECT *, row_number() OVER (PARTITION BY period_start, account_id, member_id ORDER BY d, segment) AS rn FROM dist
    ) WHERE rn = 1
),
snapshots AS (
    SELECT s.period_start, s.account_id, s.member_id, CAST(b.segment AS INTEGER) AS segment, s.impressions, s.landing_page_clicks, s.other_engagements, s.conversions, s.post_view_conversions, s.post_click_conversions, s.likes, s.comment_likes, s.comments, s.shares, s.follows, s.lead_form_opens, s.leads, s.company_page_clicks
    FROM scored s JOIN best b USING (period_start, account_id, member_id)
),
counts AS (SELECT account_id, period_start, segment, CAST(count(*) AS BIGINT) AS members FROM snapshots GROUP BY ALL)
SELECT account_id, period_start, segment, members,
    100.0 * members / sum(members) OVER (PARTITION BY account_id, period_start) AS share
FROM counts
