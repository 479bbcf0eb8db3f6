WITH looked_up AS (
    SELECT requested_id, status, prediction_date,
           make_timestamp(epoch_us(tstamp))::DATE AS request_day
    FROM answered_requests LEFT JOIN stored_predictions ON client_id = requested_id
    WHERE status IN ('ok', 'not_found')
)
SELECT request_day,
       count(*) AS requests,
       count(*) FILTER (status = 'ok') AS found,
       found / requests AS hit_rate,
       avg(request_day - prediction_date) AS mean_age_days,
       count(DISTINCT requested_id) FILTER (status = 'not_found') AS missed_clients,
       count(DISTINCT requested_id) FILTER (status = 'not_found' AND EXISTS (
           SELECT 1 FROM user_reports
           WHERE client_id = requested_id AND day_of_data_capture < request_day
       )) AS missed_known_clients
FROM looked_up
GROUP BY request_day
