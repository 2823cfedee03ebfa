WITH facts AS (
    SELECT
        member_id,
        CAST(date_partition AS date) AS day,
        impressions > 0 AS saw,
        greatest(
            landing_page_clicks, other_engagements, likes, comment_likes, comments, shares, follows, lead_form_opens, leads,
            company_page_clicks
        ) > 0 AS engaged,
        conversions > 0 AS converted
    FROM ad_stats_daily
    WHERE member_id IS NOT NULL
),
reached AS (SELECT member_id, min(day) AS reached FROM facts WHERE saw GROUP BY 1),
engaged AS (
    SELECT r.member_id, r.reached, min(f.day) AS engaged
    FROM reached r LEFT JOIN facts f ON f.member_id = r.member_id AND f.engaged AND f.day >= r.reached
    GROUP BY ALL
),
converted AS (
    SELECT e.member_id, e.reached, e.engaged, min(f.day) AS converted
    FROM engaged e LEFT JOIN facts f ON f.member_id = e.member_id AND f.converted AND f.day >= e.engaged
    GROUP BY ALL
)
SELECT
    CAST(date_trunc('month', reached) AS date) AS cohort,
    count(*) AS reached,
    count(engaged) AS engaged,
    count(converted) AS converted,
    median(date_diff('day', reached, engaged)) AS median_days_to_engage,
    median(date_diff('day', engaged, converted)) AS median_days_to_convert
FROM converted
GROUP BY 1
