-- Rank of every demographic value within its creative, day and category by impressions, then value.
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
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY days_since_epoch, months_since_epoch, years_since_epoch, account_id, campaign_id, creative_id, campaign_type, demographic_category ORDER BY impressions DESC, demographic_value DESC NULLS LAST) AS INTEGER) AS value_rank
    FROM groups
)
SELECT days_since_epoch, months_since_epoch, years_since_epoch, account_id, campaign_id, creative_id, campaign_type, demographic_category, demographic_value, impressions, value_rank FROM ranked
