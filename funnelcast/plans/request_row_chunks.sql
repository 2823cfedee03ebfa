-- Request-log rows numbered from 1 in (logged_at, request_id) order, in chunks of 100,000.
SELECT request_id, logged_at,
    CAST(row_number() OVER (ORDER BY logged_at, request_id) AS BIGINT) AS row_num,
    CAST(floor((row_number() OVER (ORDER BY logged_at, request_id) - 1) / 100000) AS BIGINT) AS chunk_id
FROM request_log
