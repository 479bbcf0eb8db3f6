WITH stored AS (
    SELECT 'user_reports' AS table_name, client_id, day_of_data_capture AS day FROM user_reports
    UNION ALL SELECT 'brand_reports', client_id, day_of_data_capture FROM brand_reports
    UNION ALL SELECT 'session_reports', client_id, day_of_data_capture FROM session_reports
    UNION ALL SELECT 'stage_reports', client_id, day_of_data_capture FROM stage_reports
    UNION ALL SELECT 'hit_reports', client_id, day_of_data_capture FROM hit_reports
    UNION ALL SELECT 'product_reports', client_id, day_of_data_capture FROM product_reports
    UNION ALL SELECT 'session_indexes', client_id, day_of_data_capture FROM session_indexes
), placed AS (
    SELECT *, CASE WHEN day BETWEEN DATE '2025-01-01' AND DATE '2025-03-01' THEN 'training'
                   WHEN day BETWEEN DATE '2025-03-02' AND DATE '2025-04-30' THEN 'prediction'
                   ELSE 'outside' END AS window_name
    FROM stored
), table_names AS (
    SELECT unnest(['user_reports', 'brand_reports', 'session_reports', 'stage_reports',
                   'hit_reports', 'product_reports', 'session_indexes']) AS table_name
), windows AS (
    SELECT table_name, unnest(['training', 'prediction', 'outside']) AS window_name FROM table_names
)
SELECT table_name, window_name, count(day) AS row_count, count(DISTINCT client_id) AS clients,
       min(day) AS first_day, max(day) AS last_day
FROM windows LEFT JOIN placed USING (table_name, window_name)
GROUP BY ALL
