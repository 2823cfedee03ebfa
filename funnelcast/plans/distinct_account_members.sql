-- Distinct account-member pairs under the two studied objectives.
SELECT DISTINCT account_urn, header.member_id AS member_id
FROM engagement_daily
WHERE objective IN ('BRAND_AWARENESS', 'WEBSITE_VISIT') AND header.member_id IS NOT NULL
