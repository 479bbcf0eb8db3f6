WITH sides (side, first_day, last_day) AS (
    VALUES ('before', DATE '2025-02-28', DATE '2025-04-29'),
           ('after', DATE '2025-03-01', DATE '2025-04-30')
), visitors AS (
    SELECT side, client_id
    FROM user_features JOIN sides ON day_of_data_capture BETWEEN first_day AND last_day
), complete AS (
    SELECT side, client_id, (day_of_data_capture, session_id) AS visit
    FROM session_features
    SEMI JOIN session_indexes USING (client_id, day_of_data_capture, session_id)
    SEMI JOIN stage_reports USING (client_id, day_of_data_capture, session_id)
    SEMI JOIN hit_features USING (client_id, day_of_data_capture, session_id)
    JOIN sides ON day_of_data_capture BETWEEN first_day AND last_day
    SEMI JOIN visitors USING (side, client_id)
)
SELECT client_id,
       count(*) FILTER (side = 'before') AS sessions_before,
       count(*) FILTER (side = 'after') AS sessions_after,
       CASE WHEN sessions_before = 0 THEN 'added'
            WHEN sessions_after = 0 THEN 'removed'
            WHEN count(*) < 2 * count(DISTINCT visit) THEN 'changed'
            ELSE 'same' END AS change
FROM complete
GROUP BY client_id
