-- Every distinct key of the request-context maps.
SELECT DISTINCT k AS key
FROM (SELECT unnest(map_keys(request_context)) AS k FROM request_log WHERE request_context IS NOT NULL)
