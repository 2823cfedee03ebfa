-- Failing engagement rows with the sorted names of the checks they fail.
WITH checked AS (
    SELECT
        account_urn,
        header.member_id AS member_id,
        objective,
        date_partition,
        received_at,
        list_filter([
            CASE WHEN NOT coalesce(regexp_full_match(date_partition, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(date_partition, 1, 10), '%Y-%m-%d') IS NOT NULL AND TRY_CAST(substr(date_partition, 12, 2) AS INTEGER) <= 23, false) THEN 'bad_partition' END,
            CASE WHEN coalesce(landing_page_clicks < 0 OR total_engagements < 0 OR other_engagements < 0 OR likes < 0
                      OR comment_likes < 0 OR comments < 0 OR shares < 0 OR follows < 0, false) THEN 'negative_metric' END,
            CASE WHEN header IS NULL OR header.member_id IS NULL THEN 'no_member' END,
            CASE WHEN objective IS NULL THEN 'no_objective' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM engagement_daily
)
SELECT account_urn, member_id, objective, date_partition, received_at, list_sort(reasons) AS reasons
FROM checked
WHERE len(reasons) > 0
