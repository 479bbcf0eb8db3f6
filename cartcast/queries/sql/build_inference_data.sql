WITH session_hits AS (
    SELECT client_id, day_of_data_capture, session_id,
           list(hit_features ORDER BY hit_position) AS hits,
           max(count(*)) OVER (PARTITION BY client_id) AS longest
    FROM hit_vectors
    GROUP BY client_id, day_of_data_capture, session_id
)
SELECT client_id, user_features,
       list(session_features ORDER BY session_position) AS sessions_features,
       list(hits || repeat([repeat([0::DOUBLE], 8)], longest - len(hits))
            ORDER BY session_position) AS hits_features,
       list(len(hits)::INT ORDER BY session_position) AS sessions_hits_count,
       list(stage_vector ORDER BY session_position) AS shopping_stages
FROM session_vectors
JOIN session_hits USING (client_id, day_of_data_capture, session_id)
JOIN user_vectors USING (client_id)
GROUP BY client_id, user_features
