WITH requests AS (
    SELECT request_id, any_value(request_context) AS context FROM request_log GROUP BY 1
),
entries AS (
    SELECT request_id, entry.key AS key, entry.value AS value
    FROM (SELECT request_id, unnest(map_entries(context)) AS entry FROM requests)
    WHERE entry.value IS NOT NULL
),
features AS (
    SELECT key, value, row_number() OVER (ORDER BY count(*) DESC, encode(key), encode(value)) - 1 AS number
    FROM entries
    GROUP BY key, value
)
SELECT
    request_id,
    coalesce(list(CAST(number AS int) ORDER BY number) FILTER (number IS NOT NULL), []) AS features
FROM requests
LEFT JOIN entries USING (request_id)
LEFT JOIN features USING (key, value)
GROUP BY 1
