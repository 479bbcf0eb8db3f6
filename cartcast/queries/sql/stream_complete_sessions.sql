SELECT client_id, day_of_data_capture, session_id, session_index, session_duration,
       count(*) AS hit_minutes, shopping_stage
FROM parse_session_features
JOIN parse_hit_features USING (client_id, day_of_data_capture, session_id)
JOIN session_indexes USING (client_id, day_of_data_capture, session_id)
JOIN session_stage_labels USING (client_id, day_of_data_capture, session_id)
GROUP BY ALL
