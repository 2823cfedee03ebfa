-- Monthly metric totals and recency-band row counts per metric, objective and pair.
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
)
SELECT
    metric, objective, CAST(date_trunc('month', day) AS DATE) AS month, account_urn, member_id,
    CAST(sum(v) AS BIGINT) AS metric_sum,
    CAST(CASE WHEN sum(v) > 0 THEN 1 ELSE 0 END AS INTEGER) AS engaged,
    CAST(count(*) FILTER (WHERE age <= 1) AS BIGINT) AS d_0_1,
    CAST(count(*) FILTER (WHERE age BETWEEN 2 AND 3) AS BIGINT) AS d_2_3,
    CAST(count(*) FILTER (WHERE age BETWEEN 4 AND 7) AS BIGINT) AS d_4_7,
    CAST(count(*) FILTER (WHERE age BETWEEN 8 AND 30) AS BIGINT) AS d_8_30,
    CAST(count(*) FILTER (WHERE age BETWEEN 31 AND 60) AS BIGINT) AS d_31_60,
    CAST(count(*) FILTER (WHERE age BETWEEN 61 AND 90) AS BIGINT) AS d_61_90,
    CAST(count(*) FILTER (WHERE age BETWEEN 91 AND 120) AS BIGINT) AS d_91_120,
    CAST(count(*) FILTER (WHERE age BETWEEN 121 AND 150) AS BIGINT) AS d_121_150,
    CAST(count(*) FILTER (WHERE age BETWEEN 151 AND 180) AS BIGINT) AS d_151_180,
    CAST(count(*) FILTER (WHERE age BETWEEN 181 AND 210) AS BIGINT) AS d_181_210,
    CAST(count(*) FILTER (WHERE age BETWEEN 211 AND 240) AS BIGINT) AS d_211_240,
    CAST(count(*) FILTER (WHERE age BETWEEN 241 AND 270) AS BIGINT) AS d_241_270,
    CAST(count(*) FILTER (WHERE age BETWEEN 271 AND 300) AS BIGINT) AS d_271_300,
    CAST(count(*) FILTER (WHERE age BETWEEN 301 AND 330) AS BIGINT) AS d_301_330,
    CAST(count(*) FILTER (WHERE age BETWEEN 331 AND 360) AS BIGINT) AS d_331_360
FROM aged
GROUP BY metric, objective, date_trunc('month', day), account_urn, member_id
