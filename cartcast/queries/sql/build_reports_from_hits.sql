WITH computed (report_type, client_id, day_of_data_capture, rest_of_key) AS (
    SELECT 'users', client_id, day_of_data_capture, [''] FROM report_users
    UNION ALL
    SELECT 'users_mobile_brand', client_id, day_of_data_capture, [''] FROM report_mobile_brands
    UNION ALL
    SELECT 'sessions', client_id, day_of_data_capture, [session_id] FROM report_sessions
    UNION ALL
    SELECT 'sessions_shopping_stages', client_id, day_of_data_capture, [session_id, shopping_stage]
    FROM report_shopping_stages
    UNION ALL
    SELECT 'hits', client_id, day_of_data_capture, [session_id, date_hour_minute]
    FROM report_hit_minutes
    UNION ALL
    SELECT 'product_info', client_id, day_of_data_capture, [session_id, product_name]
    FROM report_products
    UNION ALL
    SELECT 'session_index', client_id, day_of_data_capture, [session_id] FROM report_session_index
)
SELECT report_type, day_of_data_capture,
       count(*) AS report_rows,
       count(DISTINCT (client_id, rest_of_key)) AS stored_rows,
       count(DISTINCT client_id) AS clients
FROM computed
GROUP BY ALL
