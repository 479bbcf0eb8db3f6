SELECT client_id, tstamp, stored_predictions.* EXCLUDE (client_id, prediction_date)
FROM answered_requests JOIN stored_predictions ON client_id = requested_id
WHERE status = 'ok'
UNION
SELECT requested_id, tstamp, -1, -1, -1, -1, -1, -1
FROM answered_requests
WHERE status = 'not_found'
