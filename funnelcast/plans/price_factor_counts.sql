-- Trial rows per level of each treatment factor and block.
SELECT 'user_rating' AS factor, user_rating AS level, CAST(count(*) AS BIGINT) AS rows FROM price_trials GROUP BY user_rating
UNION ALL SELECT 'disk_size', disk_size, count(*) FROM price_trials GROUP BY disk_size
UNION ALL SELECT 'ram', ram, count(*) FROM price_trials GROUP BY ram
UNION ALL SELECT 'speed', speed, count(*) FROM price_trials GROUP BY speed
UNION ALL SELECT 'spec_block', spec_block, count(*) FROM price_trials GROUP BY spec_block
UNION ALL SELECT 'company_block', company_block, count(*) FROM price_trials GROUP BY company_block
