SELECT client_id, day_of_data_capture, session_id,
       (row_number() OVER history)::INT AS session_index,
       coalesce(day_of_data_capture - lag(day_of_data_capture) OVER history, 0)::INT
           AS days_since_last_session,
       count(*) AS hits
FROM reportable_hits
GROUP BY client_id, day_of_data_capture, session_id
WINDOW history AS (PARTITION BY client_id ORDER BY min(hit_time), session_id)
