SELECT parse_session_features.*, session_index, shopping_stage
FROM parse_session_features
JOIN session_indexes USING (client_id, day_of_data_capture, session_id)
JOIN session_stage_labels USING (client_id, day_of_data_capture, session_id)
SEMI JOIN parse_hit_features USING (client_id, day_of_data_capture, session_id)
SEMI JOIN parse_user_features USING (client_id)
