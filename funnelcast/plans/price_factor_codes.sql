-- Level codes of every factor and block, numbers in numeric order.
WITH company_block_codes AS (
    SELECT company_block, CAST(row_number() OVER (ORDER BY CASE WHEN digits THEN CAST(company_block AS HUGEINT) END, company_block) AS INTEGER) AS code
    FROM (SELECT company_block, bool_and(regexp_full_match(company_block, '[0-9]+')) OVER () AS digits FROM (SELECT DISTINCT company_block FROM price_trials))
),
spec_block_codes AS (
    SELECT spec_block, CAST(row_number() OVER (ORDER BY CASE WHEN digits THEN CAST(spec_block AS HUGEINT) END, spec_block) AS INTEGER) AS code
    FROM (SELECT spec_block, bool_and(regexp_full_match(spec_block, '[0-9]+')) OVER () AS digits FROM (SELECT DISTINCT spec_block FROM price_trials))
),
user_rating_codes AS (
    SELECT user_rating, CAST(row_number() OVER (ORDER BY CASE WHEN digits THEN CAST(user_rating AS HUGEINT) END, user_rating) AS INTEGER) AS code
    FROM (SELECT user_rating, bool_and(regexp_full_match(user_rating, '[0-9]+')) OVER () AS digits FROM (SELECT DISTINCT user_rating FROM price_trials))
),
disk_size_codes AS (
    SELECT disk_size, CAST(row_number() OVER (ORDER BY CASE WHEN digits THEN CAST(disk_size AS HUGEINT) END, disk_size) AS INTEGER) AS code
    FROM (SELECT disk_size, bool_and(regexp_full_match(disk_size, '[0-9]+')) OVER () AS digits FROM (SELECT DISTINCT disk_size FROM price_trials))
),
speed_codes AS (
    SELECT speed, CAST(row_number() OVER (ORDER BY CASE WHEN digits THEN CAST(speed AS HUGEINT) END, speed) AS INTEGER) AS code
    FROM (SELECT speed, bool_and(regexp_full_match(speed, '[0-9]+')) OVER () AS digits FROM (SELECT DISTINCT speed FROM price_trials))
),
ram_codes AS (
    SELECT ram, CAST(row_number() OVER (ORDER BY CASE WHEN digits THEN CAST(ram AS HUGEINT) END, ram) AS INTEGER) AS code
    FROM (SELECT ram, bool_and(regexp_full_match(ram, '[0-9]+')) OVER () AS digits FROM (SELECT DISTINCT ram FROM price_trials))
)
SELECT trial_id, price, company_block_codes.code AS company_block, spec_block_codes.code AS spec_block, user_rating_codes.code AS user_rating, disk_size_codes.code AS disk_size, speed_codes.code AS speed, ram_codes.code AS ram
FROM price_trials t
JOIN company_block_codes ON company_block_codes.company_block = t.company_block
JOIN spec_block_codes ON spec_block_codes.spec_block = t.spec_block
JOIN user_rating_codes ON user_rating_codes.user_rating = t.user_rating
JOIN disk_size_codes ON disk_size_codes.disk_size = t.disk_size
JOIN speed_codes ON speed_codes.speed = t.speed
JOIN ram_codes ON ram_codes.ram = t.ram
