-- The sessions that reach the network, with the stage that it should predict.
SELECT client_id, day_of_data_capture, session_id, stage_name
FROM session_stage_labels
SEMI JOIN complete_sessions USING (client_id, day_of_data_capture, session_id)
SEMI JOIN user_vectors USING (client_id)
