-- Per stage and metric: mean (nulls as 0), overall mean and their ratio.
WITH counted AS (
    SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL
),
long AS (
    SELECT segment, 'impressions' AS metric, CAST(coalesce(impressions, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'landing_page_clicks' AS metric, CAST(coalesce(landing_page_clicks, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'other_engagements' AS metric, CAST(coalesce(other_engagements, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'conversions' AS metric, CAST(coalesce(conversions, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'post_view_conversions' AS metric, CAST(coalesce(post_view_conversions, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'post_click_conversions' AS metric, CAST(coalesce(post_click_conversions, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'likes' AS metric, CAST(coalesce(likes, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'comment_likes' AS metric, CAST(coalesce(comment_likes, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'comments' AS metric, CAST(coalesce(comments, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'shares' AS metric, CAST(coalesce(shares, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'follows' AS metric, CAST(coalesce(follows, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'lead_form_opens' AS metric, CAST(coalesce(lead_form_opens, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'leads' AS metric, CAST(coalesce(leads, 0) AS DOUBLE) AS v FROM counted
    UNION ALL SELECT segment, 'company_page_clicks' AS metric, CAST(coalesce(company_page_clicks, 0) AS DOUBLE) AS v FROM counted
),
per_stage AS (SELECT segment, metric, avg(v) AS stage_mean FROM long GROUP BY segment, metric),
overall AS (SELECT metric, avg(v) AS overall_mean FROM long GROUP BY metric)
SELECT p.segment, p.metric, p.stage_mean, o.overall_mean,
    CASE WHEN o.overall_mean = 0 THEN NULL ELSE p.stage_mean / o.overall_mean END AS lift
FROM per_stage p JOIN overall o USING (metric)
