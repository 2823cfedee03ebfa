-- Numeric account id of each distinct account urn: digits after the literal prefix 'acct-'.
SELECT account_urn,
    CASE WHEN starts_with(account_urn, 'acct-') AND regexp_full_match(substr(account_urn, 6), '[0-9]+')
         THEN TRY_CAST(substr(account_urn, 6) AS BIGINT) END AS account_id
FROM (SELECT DISTINCT account_urn FROM engagement_daily)
