-- Delivery totals per demographic group, attribute ids settled by their maxima.
WITH groups AS (
    SELECT days_since_epoch, months_since_epoch, years_since_epoch, account_id, campaign_id, creative_id, campaign_type, demographic_category, demographic_value,
        CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
        CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
        CAST(sum(coalesce(spend, 0.0)) AS DOUBLE) AS spend,
        max(advertiser_company_id) AS advertiser_company_id,
        max(advertiser_industry_id) AS advertiser_industry_id,
        max(activity_id) AS activity_id,
        max(campaign_group_id) AS campaign_group_id
    FROM demographic_daily
    GROUP BY days_since_epoch, months_since_epoch, years_since_epoch, account_id, campaign_id, creative_id, campaign_type, demographic_category, demographic_value
)
SELECT * FROM groups
