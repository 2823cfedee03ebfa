-- Latest day with a positive metric value per metric and pair, objectives pooled.
WITH base AS (
    SELECT
        account_urn,
        header.member_id AS member_id,
        CASE WHEN objective = 'BRAND_AWARENESS' THEN 'awareness' ELSE 'visit' END AS objective,
        CASE WHEN regexp_full_match(substr(date_partition, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(substr(date_partition, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
        landing_page_clicks, total_engagements, other_engagements, likes, comment_likes, comments, shares, follows
    FROM engagement_daily
    WHERE objective IN ('BRAND_AWARENESS', 'WEBSITE_VISIT') AND header.member_id IS NOT NULL
),
counted AS (
    SELECT * FROM base WHERE day >= DATE '2020-08-01' AND day < DATE '2021-08-01'
),
long AS (
    SELECT c.account_urn, c.member_id, c.objective, c.day, m.metric,
        CASE m.metric WHEN 'landing_page_clicks' THEN c.landing_page_clicks WHEN 'total_engagements' THEN c.total_engagements WHEN 'other_engagements' THEN c.other_engagements WHEN 'likes' THEN c.likes WHEN 'comment_likes' THEN c.comment_likes WHEN 'comments' THEN c.comments WHEN 'shares' THEN c.shares WHEN 'follows' THEN c.follows END AS v
    FROM counted c CROSS JOIN (VALUES ('landing_page_clicks'), ('total_engagements'), ('other_engagements'), ('likes'), ('comment_likes'), ('comments'), ('shares'), ('follows')) AS m(metric)
),
anchors AS (
    SELECT metric, account_urn, member_id, max(day) AS anchor_date
    FROM long WHERE v > 0 GROUP BY metric, account_urn, member_id
)
SELECT metric, account_urn, member_id, anchor_date FROM anchors
