-- Next stage by origin stage and the engagements of the origin week.
WITH rows AS (SELECT DISTINCT * FROM segment_snapshots WHERE segment IS NOT NULL),
moves AS (
    SELECT a.segment AS src, b.segment AS dst,
        list_filter([CASE WHEN a.landing_page_clicks > 0 THEN 'landing_page_clicks' END, CASE WHEN a.other_engagements > 0 THEN 'other_engagements' END, CASE WHEN a.conversions > 0 THEN 'conversions' END, CASE WHEN a.post_view_conversions > 0 THEN 'post_view_conversions' END, CASE WHEN a.post_click_conversions > 0 THEN 'post_click_conversions' END, CASE WHEN a.likes > 0 THEN 'likes' END, CASE WHEN a.comment_likes > 0 THEN 'comment_likes' END, CASE WHEN a.comments > 0 THEN 'comments' END, CASE WHEN a.shares > 0 THEN 'shares' END, CASE WHEN a.follows > 0 THEN 'follows' END, CASE WHEN a.lead_form_opens > 0 THEN 'lead_form_opens' END, CASE WHEN a.leads > 0 THEN 'leads' END, CASE WHEN a.company_page_clicks > 0 THEN 'company_page_clicks' END], lambda x: x IS NOT NULL) AS shown
    FROM rows a JOIN rows b ON a.account_id = b.account_id AND a.member_id = b.member_id AND b.period = a.period + 7
),
long AS (SELECT src, dst, unnest(CASE WHEN len(shown) = 0 THEN ['none'] ELSE shown END) AS engagement FROM moves)
SELECT src, engagement, dst, count(*) AS transitions,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY src, engagement) AS percent
FROM long GROUP BY src, engagement, dst
