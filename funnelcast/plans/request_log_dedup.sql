-- Each request once.
SELECT request_id, any_value(logged_at) AS logged_at, any_value(request_context) AS request_context
FROM request_log GROUP BY request_id
