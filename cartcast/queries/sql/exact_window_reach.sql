-- The figures that approx_window_reach estimates.
SELECT last_day AS day_of_data_capture,
       count(*) AS hit_rows,
       count(DISTINCT client_id) AS clients,
       count(DISTINCT (client_id, hit.day_of_data_capture, session_id)) AS sessions
FROM (SELECT DISTINCT day_of_data_capture AS last_day FROM hit_reports)
JOIN hit_reports AS hit ON hit.day_of_data_capture BETWEEN last_day - 59 AND last_day
GROUP BY last_day
