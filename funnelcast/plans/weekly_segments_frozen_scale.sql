-- Weekly stages scored with a scaler frozen on the 2021-07-02..2021-07-31 training sums.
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
training AS (
    SELECT account_id, member_id,
        coalesce(sum(impressions), 0) AS impressions,
        coalesce(sum(landing_page_clicks), 0) AS landing_page_clicks,
        coalesce(sum(other_engagements), 0) AS other_engagements,
        coalesce(sum(conversions), 0) AS conversions,
        coalesce(sum(post_view_conversions), 0) AS post_view_conversions,
        coalesce(sum(post_click_conversions), 0) AS post_click_conversions,
        coalesce(sum(likes), 0) AS likes,
        coalesce(sum(comment_likes), 0) AS comment_likes,
        coalesce(sum(comments), 0) AS comments,
        coalesce(sum(shares), 0) AS shares,
        coalesce(sum(follows), 0) AS follows,
        coalesce(sum(lead_form_opens), 0) AS lead_form_opens,
        coalesce(sum(leads), 0) AS leads,
        coalesce(sum(company_page_clicks), 0) AS company_page_clicks
    FROM ad_stats_daily
    WHERE member_id IS NOT NULL AND CAST(try_strptime(date_partition, '%Y-%m-%d') AS DATE) BETWEEN DATE '2021-07-02' AND DATE '2021-07-31'
    GROUP BY account_id, member_id
),
frozen AS (
    SELECT
        avg(CAST(impressions AS DOUBLE)) AS mean_impressions, stddev_samp(CAST(impressions AS DOUBLE)) AS sd_impressions,
        avg(CAST(landing_page_clicks AS DOUBLE)) AS mean_landing_page_clicks, stddev_samp(CAST(landing_page_clicks AS DOUBLE)) AS sd_landing_page_clicks,
        avg(CAST(other_engagements AS DOUBLE)) AS mean_other_engagements, stddev_samp(CAST(other_engagements AS DOUBLE)) AS sd_other_engagements,
        avg(CAST(conversions AS DOUBLE)) AS mean_conversions, stddev_samp(CAST(conversions AS DOUBLE)) AS sd_conversions,
        avg(CAST(post_view_conversions AS DOUBLE)) AS mean_post_view_conversions, stddev_samp(CAST(post_view_conversions AS DOUBLE)) AS sd_post_view_conversions,
        avg(CAST(post_click_conversions AS DOUBLE)) AS mean_post_click_conversions, stddev_samp(CAST(post_click_conversions AS DOUBLE)) AS sd_post_click_conversions,
        avg(CAST(likes AS DOUBLE)) AS mean_likes, stddev_samp(CAST(likes AS DOUBLE)) AS sd_likes,
        avg(CAST(comment_likes AS DOUBLE)) AS mean_comment_likes, stddev_samp(CAST(comment_likes AS DOUBLE)) AS sd_comment_likes,
        avg(CAST(comments AS DOUBLE)) AS mean_comments, stddev_samp(CAST(comments AS DOUBLE)) AS sd_comments,
        avg(CAST(shares AS DOUBLE)) AS mean_shares, stddev_samp(CAST(shares AS DOUBLE)) AS sd_shares,
        avg(CAST(follows AS DOUBLE)) AS mean_follows, stddev_samp(CAST(follows AS DOUBLE)) AS sd_follows,
        avg(CAST(lead_form_opens AS DOUBLE)) AS mean_lead_form_opens, stddev_samp(CAST(lead_form_opens AS DOUBLE)) AS sd_lead_form_opens,
        avg(CAST(leads AS DOUBLE)) AS mean_leads, stddev_samp(CAST(leads AS DOUBLE)) AS sd_leads,
        avg(CAST(company_page_clicks AS DOUBLE)) AS mean_company_page_clicks, stddev_samp(CAST(company_page_clicks AS DOUBLE)) AS sd_company_page_clicks
    FROM training
),
scored AS (
    SELECT r.*, [
        CASE WHEN f.sd_impressions IS NULL OR f.sd_impressions = 0 THEN 0.0 ELSE (coalesce(r.impressions, 0) - f.mean_impressions) / f.sd_impressions END,
        CASE WHEN f.sd_landing_page_clicks IS NULL OR f.sd_landing_page_clicks = 0 THEN 0.0 ELSE (coalesce(r.landing_page_clicks, 0) - f.mean_landing_page_clicks) / f.sd_landing_page_clicks END,
        CASE WHEN f.sd_other_engagements IS NULL OR f.sd_other_engagements = 0 THEN 0.0 ELSE (coalesce(r.other_engagements, 0) - f.mean_other_engagements) / f.sd_other_engagements END,
        CASE WHEN f.sd_conversions IS NULL OR f.sd_conversions = 0 THEN 0.0 ELSE (coalesce(r.conversions, 0) - f.mean_conversions) / f.sd_conversions END,
        CASE WHEN f.sd_post_view_conversions IS NULL OR f.sd_post_view_conversions = 0 THEN 0.0 ELSE (coalesce(r.post_view_conversions, 0) - f.mean_post_view_conversions) / f.sd_post_view_conversions END,
        CASE WHEN f.sd_post_click_conversions IS NULL OR f.sd_post_click_conversions = 0 THEN 0.0 ELSE (coalesce(r.post_click_conversions, 0) - f.mean_post_click_conversions) / f.sd_post_click_conversions END,
        CASE WHEN f.sd_likes IS NULL OR f.sd_likes = 0 THEN 0.0 ELSE (coalesce(r.likes, 0) - f.mean_likes) / f.sd_likes END,
        CASE WHEN f.sd_comment_likes IS NULL OR f.sd_comment_likes = 0 THEN 0.0 ELSE (coalesce(r.comment_likes, 0) - f.mean_comment_likes) / f.sd_comment_likes END,
        CASE WHEN f.sd_comments IS NULL OR f.sd_comments = 0 THEN 0.0 ELSE (coalesce(r.comments, 0) - f.mean_comments) / f.sd_comments END,
        CASE WHEN f.sd_shares IS NULL OR f.sd_shares = 0 THEN 0.0 ELSE (coalesce(r.shares, 0) - f.mean_shares) / f.sd_shares END,
        CASE WHEN f.sd_follows IS NULL OR f.sd_follows = 0 THEN 0.0 ELSE (coalesce(r.follows, 0) - f.mean_follows) / f.sd_follows END,
        CASE WHEN f.sd_lead_form_opens IS NULL OR f.sd_lead_form_opens = 0 THEN 0.0 ELSE (coalesce(r.lead_form_opens, 0) - f.mean_lead_form_opens) / f.sd_lead_form_opens END,
        CASE WHEN f.sd_leads IS NULL OR f.sd_leads = 0 THEN 0.0 ELSE (coalesce(r.leads, 0) - f.mean_leads) / f.sd_leads END,
        CASE WHEN f.sd_company_page_clicks IS NULL OR f.sd_company_page_clicks = 0 THEN 0.0 ELSE (coalesce(r.company_page_clicks, 0) - f.mean_company_page_clicks) / f.sd_company_page_clicks END
    ] AS z
    FROM rollup r CROSS JOIN frozen f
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
)
SELECT * FROM snapshots
