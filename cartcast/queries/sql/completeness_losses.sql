WITH evidence AS (
    SELECT client_id, day_of_data_capture, session_id, 'any' AS part FROM session_reports
    UNION SELECT client_id, day_of_data_capture, session_id, 'any' FROM hit_reports
    UNION SELECT client_id, day_of_data_capture, session_id, 'session' FROM parse_session_features
    UNION SELECT client_id, day_of_data_capture, session_id, 'index' FROM session_indexes
    UNION SELECT client_id, day_of_data_capture, session_id, 'hits' FROM parse_hit_features
    UNION SELECT client_id, day_of_data_capture, session_id, 'stages' FROM stage_reports
), seen AS (
    SELECT client_id, day_of_data_capture, session_id, list(part) AS parts
    FROM evidence
    WHERE day_of_data_capture >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT day_of_data_capture,
       CASE WHEN NOT list_contains(parts, 'session') THEN 'no_session'
            WHEN NOT list_contains(parts, 'index') THEN 'no_index'
            WHEN NOT list_contains(parts, 'hits') THEN 'no_hits'
            WHEN NOT list_contains(parts, 'stages') THEN 'no_stages'
            WHEN days IS NULL THEN 'no_user'
            WHEN browser IS NULL THEN 'no_browser'
            ELSE 'kept' END AS outcome,
       count(*) AS sessions,
       count(DISTINCT client_id) AS clients
FROM seen LEFT JOIN user_totals USING (client_id)
GROUP BY ALL
