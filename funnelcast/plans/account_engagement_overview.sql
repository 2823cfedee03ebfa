-- Engagement rows and engaged members next to ad-statistics rows and impressions per numeric account.
WITH eng AS (
    SELECT
        CASE WHEN starts_with(account_urn, 'acct-') AND regexp_full_match(substr(account_urn, 6), '[0-9]+')
             THEN TRY_CAST(substr(account_urn, 6) AS BIGINT) END AS account_id,
        header.member_id AS member_id,
        total_engagements
    FROM engagement_daily
),
e AS (
    SELECT account_id, count(*) AS engagement_rows,
        count(DISTINCT member_id) FILTER (WHERE total_engagements > 0) AS engaged_members
    FROM eng WHERE account_id IS NOT NULL GROUP BY account_id
),
s AS (
    SELECT account_id, count(*) AS stats_rows, sum(impressions) AS impressions
    FROM ad_stats_daily GROUP BY account_id
)
SELECT coalesce(e.account_id, s.account_id) AS account_id,
    CAST(coalesce(e.engagement_rows, 0) AS BIGINT) AS engagement_rows,
    CAST(coalesce(e.engaged_members, 0) AS BIGINT) AS engaged_members,
    CAST(coalesce(s.stats_rows, 0) AS BIGINT) AS stats_rows,
    CAST(coalesce(s.impressions, 0) AS BIGINT) AS impressions
FROM e FULL OUTER JOIN s ON e.account_id = s.account_id
