WITH types AS (
    SELECT unnest(['users', 'users_mobile_brand', 'sessions', 'sessions_shopping_stages', 'hits',
                   'product_info', 'session_index']) AS report_type,
           min(day_of_data_capture) AS first_day, max(day_of_data_capture) AS last_day
    FROM report_pages
), due AS (
    SELECT report_type,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day_of_data_capture
    FROM types
)
SELECT report_type, day_of_data_capture,
       count(pull_id) AS attempts, coalesce(max(records), 0) AS most_records
FROM due LEFT JOIN audit_report_pulls USING (report_type, day_of_data_capture)
GROUP BY ALL
HAVING count(*) FILTER (status IN ('complete', 'empty')) = 0
