-- Each metric's positive importance per destination stage, with its share of the metric's total.
WITH clean AS (
    SELECT sheet_id,
        TRY_CAST(regexp_replace(src, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) AS src,
        TRY_CAST(regexp_replace(dst, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS INTEGER) AS dst,
        CASE WHEN regexp_replace(impressions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(impressions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS impressions,
        CASE WHEN regexp_replace(landing_page_clicks, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(landing_page_clicks, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS landing_page_clicks,
        CASE WHEN regexp_replace(other_engagements, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(other_engagements, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS other_engagements,
        CASE WHEN regexp_replace(conversions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(conversions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS conversions,
        CASE WHEN regexp_replace(post_view_conversions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(post_view_conversions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS post_view_conversions,
        CASE WHEN regexp_replace(post_click_conversions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(post_click_conversions, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS post_click_conversions,
        CASE WHEN regexp_replace(likes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(likes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS likes,
        CASE WHEN regexp_replace(comment_likes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(comment_likes, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS comment_likes,
        CASE WHEN regexp_replace(comments, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(comments, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS comments,
        CASE WHEN regexp_replace(shares, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(shares, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS shares,
        CASE WHEN regexp_replace(follows, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(follows, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS follows,
        CASE WHEN regexp_replace(lead_form_opens, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(lead_form_opens, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS lead_form_opens,
        CASE WHEN regexp_replace(leads, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(leads, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS leads,
        CASE WHEN regexp_replace(company_page_clicks, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') IN ('-', '') THEN NULL ELSE TRY_CAST(regexp_replace(company_page_clicks, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS BIGINT) END AS company_page_clicks
    FROM importance_sheet
),
long AS (
    SELECT c.sheet_id, c.src, c.dst, m.feature, m.pos, CASE m.feature WHEN 'impressions' THEN c.impressions WHEN 'landing_page_clicks' THEN c.landing_page_clicks WHEN 'other_engagements' THEN c.other_engagements WHEN 'conversions' THEN c.conversions WHEN 'post_view_conversions' THEN c.post_view_conversions WHEN 'post_click_conversions' THEN c.post_click_conversions WHEN 'likes' THEN c.likes WHEN 'comment_likes' THEN c.comment_likes WHEN 'comments' THEN c.comments WHEN 'shares' THEN c.shares WHEN 'follows' THEN c.follows WHEN 'lead_form_opens' THEN c.lead_form_opens WHEN 'leads' THEN c.leads WHEN 'company_page_clicks' THEN c.company_page_clicks END AS importance
    FROM clean c CROSS JOIN (VALUES ('impressions', 0), ('landing_page_clicks', 1), ('other_engagements', 2), ('conversions', 3), ('post_view_conversions', 4), ('post_click_conversions', 5), ('likes', 6), ('comment_likes', 7), ('comments', 8), ('shares', 9), ('follows', 10), ('lead_form_opens', 11), ('leads', 12), ('company_page_clicks', 13)) AS m(feature, pos)
),
flows AS (
    SELECT sheet_id, dst, feature AS metric, CAST(sum(importance) AS BIGINT) AS total
    FROM long WHERE importance > 0 GROUP BY sheet_id, dst, feature
)
SELECT sheet_id, metric, dst, total, 100.0 * total / sum(total) OVER (PARTITION BY sheet_id, metric) AS share FROM flows
