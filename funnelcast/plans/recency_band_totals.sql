-- Rows and distinct pairs per metric, objective and recency band.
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
),
aged AS (
    SELECT l.*, datediff('day', l.day, coalesce(a.anchor_date, DATE '2021-08-01')) AS age
    FROM long l LEFT JOIN anchors a USING (metric, account_urn, member_id)
),
bands AS (
    SELECT metric, objective, account_urn, member_id, CASE WHEN age <= 1 THEN '0_1' WHEN age BETWEEN 2 AND 3 THEN '2_3' WHEN age BETWEEN 4 AND 7 THEN '4_7' WHEN age BETWEEN 8 AND 30 THEN '8_30' WHEN age BETWEEN 31 AND 60 THEN '31_60' WHEN age BETWEEN 61 AND 90 THEN '61_90' WHEN age BETWEEN 91 AND 120 THEN '91_120' WHEN age BETWEEN 121 AND 150 THEN '121_150' WHEN age BETWEEN 151 AND 180 THEN '151_180' WHEN age BETWEEN 181 AND 210 THEN '181_210' WHEN age BETWEEN 211 AND 240 THEN '211_240' WHEN age BETWEEN 241 AND 270 THEN '241_270' WHEN age BETWEEN 271 AND 300 THEN '271_300' WHEN age BETWEEN 301 AND 330 THEN '301_330' WHEN age BETWEEN 331 AND 360 THEN '331_360' END AS band FROM aged
)
SELECT metric, objective, band, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT (account_urn, member_id)) AS BIGINT) AS pairs
FROM bands WHERE band IS NOT NULL
GROUP BY metric, objective, band
