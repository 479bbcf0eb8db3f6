SELECT request_id, requested_id, status, rounded_predictions.* EXCLUDE (client_id)
FROM answered_requests
LEFT JOIN rounded_predictions ON client_id = if(status = 'ok', requested_id, NULL)
