-- The 100 pairs with the most total engagements, ranked from 1.
WITH totals AS (
    SELECT account_urn, header.member_id AS member_id, CAST(sum(total_engagements) AS BIGINT) AS total_engagements
    FROM engagement_daily
    WHERE header.member_id IS NOT NULL
    GROUP BY account_urn, header.member_id
)
SELECT CAST(row_number() OVER (ORDER BY total_engagements DESC NULLS LAST, member_id ASC, account_urn ASC) AS INTEGER) AS rank,
    account_urn, member_id, total_engagements
FROM totals
ORDER BY rank
LIMIT 100
