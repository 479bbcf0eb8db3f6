WITH types AS (
    SELECT unnest(['users', 'users_mobile_brand', 'sessions', 'sessions_shopping_stages', 'hits',
                   'product_info', 'session_index']) AS report_type
), days AS (
    SELECT report_type, DATE '2025-05-03' - unnest([1, 2, 3, 4, 5]) AS day_of_data_capture
    FROM types
)
SELECT report_type, day_of_data_capture,
       count(client_id) AS stored_rows,
       count(DISTINCT client_id) AS clients,
       count(DISTINCT (client_id, session_id)) FILTER (session_id <> '') AS sessions
FROM days LEFT JOIN route_report_records USING (report_type, day_of_data_capture)
GROUP BY ALL
