-- Every request-context key with the earliest time a row holding it was logged.
SELECT k AS key, min(logged_at) AS first_logged_at
FROM (SELECT unnest(map_keys(request_context)) AS k, logged_at FROM request_log WHERE request_context IS NOT NULL)
GROUP BY k
