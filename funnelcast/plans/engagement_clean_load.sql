-- Valid engagement rows, flattened and typed, exact repeats kept once.
SELECT DISTINCT
    header.member_id AS member_id,
    header.surface AS surface,
    account_urn,
    objective,
    CAST(strptime(substr(date_partition, 1, 10), '%Y-%m-%d') AS DATE) AS event_date,
    CAST(substr(date_partition, 12, 2) AS INTEGER) AS event_hour,
    landing_page_clicks, total_engagements, other_engagements, likes, comment_likes, comments, shares, follows,
    received_at
FROM engagement_daily
WHERE coalesce(regexp_full_match(date_partition, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(date_partition, 1, 10), '%Y-%m-%d') IS NOT NULL AND TRY_CAST(substr(date_partition, 12, 2) AS INTEGER) <= 23, false)
  AND header.member_id IS NOT NULL
  AND objective IS NOT NULL
  AND NOT coalesce(landing_page_clicks < 0 OR total_engagements < 0 OR other_engagements < 0 OR likes < 0
      OR comment_likes < 0 OR comments < 0 OR shares < 0 OR follows < 0, false)
