SELECT client_id, day_of_data_capture, session_id, date_hour_minute,
       row_number() OVER (
           PARTITION BY client_id
           ORDER BY day_of_data_capture DESC, session_id, date_hour_minute) AS position,
       length(json_data)::INT AS data_length
FROM hit_reports
