WITH session_counts AS (
    SELECT client_id, count(*) AS sessions,
           count(*) FILTER (shopping_stage = 'TRANSACTION') AS buying_sessions
    FROM complete_sessions
    GROUP BY client_id
), hit_counts AS (
    SELECT client_id, count(*) AS hit_rows,
           count(DISTINCT (day_of_data_capture, session_id, date_hour_minute)) AS hit_minutes
    FROM complete_hits
    GROUP BY client_id
)
SELECT client_id, session_count, mobile_device_branding,
       sessions, buying_sessions, hit_rows, hit_minutes
FROM complete_users JOIN session_counts USING (client_id) JOIN hit_counts USING (client_id)
