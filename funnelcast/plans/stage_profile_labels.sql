-- The three highest metrics of each centroid with trimmed display names for the stage and the metric.
WITH exploded AS (
    SELECT segment, unnest(range(1, len(center) + 1)) AS pos, unnest(center) AS z FROM segment_centroids
),
ranked AS (
    SELECT segment, pos, z, row_number() OVER (PARTITION BY segment ORDER BY z DESC, pos ASC) AS rank FROM exploded
),
labels AS (
    SELECT regexp_replace(kind, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS kind,
        CASE WHEN regexp_replace(kind, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = 'metric' THEN lower(regexp_replace(code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) ELSE regexp_replace(code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS code,
        min(regexp_replace(label, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') COLLATE C) AS label
    FROM display_labels GROUP BY 1, 2
)
SELECT r.segment, s.label AS stage_label, CAST(r.rank AS INTEGER) AS rank, ['impressions', 'landing_page_clicks', 'other_engagements', 'conversions', 'post_view_conversions', 'post_click_conversions', 'likes', 'comment_likes', 'comments', 'shares', 'follows', 'lead_form_opens', 'leads', 'company_page_clicks'][r.pos] AS metric, m.label AS metric_label, r.z
FROM ranked r
LEFT JOIN labels s ON s.kind = 'segment' AND s.code = CAST(r.segment AS VARCHAR)
LEFT JOIN labels m ON m.kind = 'metric' AND m.code = ['impressions', 'landing_page_clicks', 'other_engagements', 'conversions', 'post_view_conversions', 'post_click_conversions', 'likes', 'comment_likes', 'comments', 'shares', 'follows', 'lead_form_opens', 'leads', 'company_page_clicks'][r.pos]
WHERE r.rank <= 3
