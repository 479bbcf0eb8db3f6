WITH stored_rows (report_type, client_id, day_of_data_capture, session_id, detail) AS (
    SELECT 'users', client_id, day_of_data_capture, '', '' FROM user_reports
    UNION ALL
    SELECT 'users_mobile_brand', client_id, day_of_data_capture, '', '' FROM brand_reports
    UNION ALL
    SELECT 'sessions', client_id, day_of_data_capture, session_id, '' FROM session_reports
    UNION ALL
    SELECT 'sessions_shopping_stages', client_id, day_of_data_capture, session_id, shopping_stage
    FROM stage_reports
    UNION ALL
    SELECT 'hits', client_id, day_of_data_capture, session_id, date_hour_minute FROM hit_reports
    UNION ALL
    SELECT 'product_info', client_id, day_of_data_capture, session_id, product_name
    FROM product_reports
    UNION ALL
    SELECT 'session_index', client_id, day_of_data_capture, session_id, '' FROM session_indexes
), stored AS (
    -- Should a table repeat a row, a day that is rewritten keeps it only once.
    SELECT *
    FROM stored_rows
    QUALIFY (report_type, day_of_data_capture)
                NOT IN (SELECT (report_type, day_of_data_capture) FROM route_report_records)
        OR row_number() OVER (
            PARTITION BY report_type, client_id, day_of_data_capture, session_id, detail) = 1
)
SELECT report_type, day_of_data_capture,
       count(*) FILTER (stored.detail IS NULL) AS inserted,
       count(*) FILTER (stored.detail IS NOT NULL AND page_id IS NOT NULL) AS replaced,
       count(*) FILTER (page_id IS NULL) AS untouched,
       count(DISTINCT client_id) AS clients
FROM stored
FULL JOIN route_report_records
    USING (report_type, client_id, day_of_data_capture, session_id, detail)
GROUP BY ALL
