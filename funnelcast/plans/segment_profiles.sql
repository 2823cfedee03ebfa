-- The three highest metrics of each centroid, ties in metric order.
WITH exploded AS (
    SELECT segment, unnest(range(1, len(center) + 1)) AS pos, unnest(center) AS z FROM segment_centroids
),
ranked AS (
    SELECT segment, pos, z, row_number() OVER (PARTITION BY segment ORDER BY z DESC, pos ASC) AS rank FROM exploded
)
SELECT segment, CAST(rank AS INTEGER) AS rank, ['impressions', 'landing_page_clicks', 'other_engagements', 'conversions', 'post_view_conversions', 'post_click_conversions', 'likes', 'comment_likes', 'comments', 'shares', 'follows', 'lead_form_opens', 'leads', 'company_page_clicks'][pos] AS metric, z FROM ranked WHERE rank <= 3
