-- Each request that names a client, once, with its status.
WITH named AS (
    SELECT DISTINCT request_id, tstamp, authorized, client_id IS NULL AS from_page,
           coalesce(client_id, 'GA' || split(cookie, '.')[-2] || '.' || split(cookie, '.')[-1])
               AS requested_id
    FROM prediction_requests
)
SELECT *, CASE WHEN authorized IS NOT TRUE THEN 'unauthorized'
               WHEN NOT regexp_full_match(requested_id, '[a-zA-Z0-9.]+') THEN 'invalid_id'
               WHEN requested_id IN (SELECT client_id FROM stored_predictions) THEN 'ok'
               ELSE 'not_found' END AS status
FROM named
WHERE requested_id IS NOT NULL
