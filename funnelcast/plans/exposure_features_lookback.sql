-- Exposure features with band counts limited to rows 1 to 729 days before the anchor.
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
monthly AS (
    SELECT metric, objective, date_trunc('month', day) AS month, account_urn, member_id, sum(v) AS metric_sum
    FROM aged GROUP BY ALL
),
months AS (
    SELECT metric, objective, account_urn, member_id,
        CAST(sum(CASE WHEN metric_sum > 0 THEN 1 ELSE 0 END) AS BIGINT) AS engaged_months
    FROM monthly GROUP BY ALL
),
band_counts AS (
    SELECT metric, objective, account_urn, member_id,
        count(*) FILTER (WHERE age BETWEEN 1 AND 1 AND age > 0 AND age < 730) AS d_0_1,
        count(*) FILTER (WHERE age BETWEEN 2 AND 3 AND age > 0 AND age < 730) AS d_2_3,
        count(*) FILTER (WHERE age BETWEEN 4 AND 7 AND age > 0 AND age < 730) AS d_4_7,
        count(*) FILTER (WHERE age BETWEEN 8 AND 30 AND age > 0 AND age < 730) AS d_8_30,
        count(*) FILTER (WHERE age BETWEEN 31 AND 60 AND age > 0 AND age < 730) AS d_31_60,
        count(*) FILTER (WHERE age BETWEEN 61 AND 90 AND age > 0 AND age < 730) AS d_61_90,
        count(*) FILTER (WHERE age BETWEEN 91 AND 120 AND age > 0 AND age < 730) AS d_91_120,
        count(*) FILTER (WHERE age BETWEEN 121 AND 150 AND age > 0 AND age < 730) AS d_121_150,
        count(*) FILTER (WHERE age BETWEEN 151 AND 180 AND age > 0 AND age < 730) AS d_151_180,
        count(*) FILTER (WHERE age BETWEEN 181 AND 210 AND age > 0 AND age < 730) AS d_181_210,
        count(*) FILTER (WHERE age BETWEEN 211 AND 240 AND age > 0 AND age < 730) AS d_211_240,
        count(*) FILTER (WHERE age BETWEEN 241 AND 270 AND age > 0 AND age < 730) AS d_241_270,
        count(*) FILTER (WHERE age BETWEEN 271 AND 300 AND age > 0 AND age < 730) AS d_271_300,
        count(*) FILTER (WHERE age BETWEEN 301 AND 330 AND age > 0 AND age < 730) AS d_301_330,
        count(*) FILTER (WHERE age BETWEEN 331 AND 360 AND age > 0 AND age < 730) AS d_331_360
    FROM aged GROUP BY ALL
),
per_objective AS (
    SELECT * FROM months JOIN band_counts USING (metric, objective, account_urn, member_id)
)
SELECT
    a.metric, a.account_urn, a.member_id,
    CAST(greatest(a.engaged_months, v.engaged_months) AS BIGINT) AS label,
    a.engaged_months AS awareness_engaged_months,
    CAST(a.d_0_1 AS BIGINT) AS awareness_0_1, CAST(a.d_2_3 AS BIGINT) AS awareness_2_3, CAST(a.d_4_7 AS BIGINT) AS awareness_4_7, CAST(a.d_8_30 AS BIGINT) AS awareness_8_30, CAST(a.d_31_60 AS BIGINT) AS awareness_31_60, CAST(a.d_61_90 AS BIGINT) AS awareness_61_90, CAST(a.d_91_120 AS BIGINT) AS awareness_91_120, CAST(a.d_121_150 AS BIGINT) AS awareness_121_150, CAST(a.d_151_180 AS BIGINT) AS awareness_151_180, CAST(a.d_181_210 AS BIGINT) AS awareness_181_210, CAST(a.d_211_240 AS BIGINT) AS awareness_211_240, CAST(a.d_241_270 AS BIGINT) AS awareness_241_270, CAST(a.d_271_300 AS BIGINT) AS awareness_271_300, CAST(a.d_301_330 AS BIGINT) AS awareness_301_330, CAST(a.d_331_360 AS BIGINT) AS awareness_331_360,
    v.engaged_months AS visit_engaged_months,
    CAST(v.d_0_1 AS BIGINT) AS visit_0_1, CAST(v.d_2_3 AS BIGINT) AS visit_2_3, CAST(v.d_4_7 AS BIGINT) AS visit_4_7, CAST(v.d_8_30 AS BIGINT) AS visit_8_30, CAST(v.d_31_60 AS BIGINT) AS visit_31_60, CAST(v.d_61_90 AS BIGINT) AS visit_61_90, CAST(v.d_91_120 AS BIGINT) AS visit_91_120, CAST(v.d_121_150 AS BIGINT) AS visit_121_150, CAST(v.d_151_180 AS BIGINT) AS visit_151_180, CAST(v.d_181_210 AS BIGINT) AS visit_181_210, CAST(v.d_211_240 AS BIGINT) AS visit_211_240, CAST(v.d_241_270 AS BIGINT) AS visit_241_270, CAST(v.d_271_300 AS BIGINT) AS visit_271_300, CAST(v.d_301_330 AS BIGINT) AS visit_301_330, CAST(v.d_331_360 AS BIGINT) AS visit_331_360
FROM per_objective a
JOIN per_objective v
  ON a.metric = v.metric AND a.account_urn = v.account_urn AND a.member_id = v.member_id
 AND a.objective = 'awareness' AND v.objective = 'visit'
