WITH brands AS (
    SELECT client_id, first(mobile_device_branding ORDER BY day_of_data_capture) AS brand
    FROM brand_reports
    GROUP BY client_id
), counts AS (
    SELECT client_id, max(session_index) AS session_count FROM session_indexes GROUP BY client_id
)
SELECT client_id, device_category, browser,
       coalesce(brand, '(not set)') AS mobile_device_branding,
       session_count, revenue_per_user, transactions_per_user
FROM user_totals
JOIN counts USING (client_id)
LEFT JOIN brands USING (client_id)
SEMI JOIN complete_sessions USING (client_id)
