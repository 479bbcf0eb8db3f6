SELECT make_timestamp(epoch_us(tstamp))::DATE AS request_day, message,
       count(*) AS calls,
       count(DISTINCT client_id) AS clients,
       count(DISTINCT client_id) FILTER (purchase_hit_id IS NOT NULL) AS converted_clients,
       converted_clients / clients AS conversion_rate
FROM stream_message_conversions JOIN answered_requests USING (request_id)
GROUP BY request_day, message
