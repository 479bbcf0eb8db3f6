SELECT client_id, day_of_data_capture, session_id,
       row_number() OVER (
           PARTITION BY client_id, day_of_data_capture, session_id
           ORDER BY date_hour_minute, scaled)::INT AS hit_position,
       date_hour_minute, scaled AS hit_features
FROM scaled_inputs
WHERE level = 'hit'
