-- The importance export with trimmed integer stage ids and whole-number metric cells.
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
