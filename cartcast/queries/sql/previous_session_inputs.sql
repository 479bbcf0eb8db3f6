SELECT client_id, day_of_data_capture, session_id, session_position,
       lag(session_id) OVER history AS previous_session_id,
       coalesce(lag(stage_vector) OVER history, repeat([0::DOUBLE], 6)) AS previous_stage,
       coalesce(lag(session_features) OVER history, repeat([0::DOUBLE], 14)) AS previous_features
FROM session_vectors
WINDOW history AS (PARTITION BY client_id ORDER BY session_position)
