SELECT request_id, requested_id AS client_id,
       coalesce(top_stage, 'n/a') AS top_stage,
       coalesce(decision, 'n/a') AS decision,
       coalesce(message, 'general') AS message
FROM answered_requests
LEFT JOIN client_stage_decisions AS decided
    ON decided.client_id = if(status = 'ok', requested_id, NULL)
WHERE from_page AND status <> 'unauthorized'
