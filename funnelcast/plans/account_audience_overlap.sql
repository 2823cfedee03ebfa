WITH reached AS (
    SELECT DISTINCT account_id, member_id FROM ad_stats_daily WHERE member_id IS NOT NULL AND impressions > 0
),
audience AS (SELECT account_id, count(*) AS members FROM reached GROUP BY 1),
shared AS (
    SELECT a.account_id AS account_a, b.account_id AS account_b, count(*) AS shared
    FROM reached a JOIN reached b ON a.member_id = b.member_id AND a.account_id < b.account_id
    GROUP BY 1, 2
)
SELECT account_a, account_b, shared, 100.0 * shared / a.members AS percent_a, 100.0 * shared / b.members AS percent_b
FROM shared
JOIN audience a ON a.account_id = account_a
JOIN audience b ON b.account_id = account_b
