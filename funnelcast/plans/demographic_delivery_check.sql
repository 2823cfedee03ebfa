WITH report AS (
    SELECT
        CAST('1970-01-01' AS date) + days_since_epoch AS stat_date,
        account_id,
        demographic_category,
        sum(coalesce(impressions, 0)) AS reported
    FROM demographic_daily
    GROUP BY ALL
),
delivery AS (
    SELECT CAST(date_partition AS date) AS stat_date, account_id, sum(coalesce(impressions, 0)) AS delivered
    FROM ad_stats_daily
    GROUP BY ALL
),
accounts AS (
    SELECT stat_date, account_id FROM report
    UNION
    SELECT stat_date, account_id FROM delivery WHERE stat_date IN (SELECT stat_date FROM report)
),
wanted AS (
    SELECT * FROM accounts JOIN (SELECT DISTINCT stat_date, demographic_category FROM report) USING (stat_date)
)
SELECT
    stat_date,
    account_id,
    demographic_category,
    CAST(coalesce(reported, 0) AS bigint) AS reported,
    CAST(coalesce(delivered, 0) AS bigint) AS delivered,
    CASE WHEN delivered > 0 THEN 100.0 * coalesce(reported, 0) / delivered END AS percent
FROM wanted
LEFT JOIN report USING (stat_date, account_id, demographic_category)
LEFT JOIN delivery USING (stat_date, account_id)
