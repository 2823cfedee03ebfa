-- One stored row per account, member and week.
SELECT DISTINCT account_id, member_id, period, segment, impressions, landing_page_clicks, other_engagements, conversions, post_view_conversions, post_click_conversions, likes, comment_likes, comments, shares, follows, lead_form_opens, leads, company_page_clicks
FROM segment_snapshots
