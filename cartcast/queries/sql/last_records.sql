-- The last sound landed record on each table key, and how many fell on that key.
WITH addressed AS (
    SELECT report_type,
           if(starts_with(dimensions[1], 'GA'), dimensions[1], 'UNKNOWN') AS client_id,
           day_of_data_capture,
           if(report_type IN ('users', 'users_mobile_brand'), '',
              dimensions[2] || '.' || client_id || '.' || epoch(day_of_data_capture)::BIGINT
           ) AS session_id,
           CASE WHEN report_type IN ('hits', 'sessions_shopping_stages') THEN dimensions[3]
                WHEN report_type = 'product_info' THEN dimensions[4]
                ELSE '' END AS detail,
           page_id, row_position,
           CASE WHEN report_type = 'users_mobile_brand' THEN dimensions[2]
                WHEN report_type IN ('product_info', 'session_index') THEN dimensions[3]
           END AS attribute,
           fetched_at
    FROM read_report_pages JOIN report_pages USING (page_id, report_type, day_of_data_capture)
    WHERE dimensions[1] IS NOT NULL
)
SELECT * EXCLUDE (fetched_at), count(*) OVER same_key AS versions
FROM addressed
WHERE session_id IS NOT NULL AND detail IS NOT NULL AND CASE report_type
    WHEN 'sessions_shopping_stages'
        THEN detail IN ('ALL_VISITS', 'PRODUCT_VIEW', 'ADD_TO_CART', 'CHECKOUT', 'TRANSACTION')
    WHEN 'session_index' THEN regexp_full_match(attribute, '[0-9]{1,9}')
    ELSE report_type IN ('users', 'users_mobile_brand', 'sessions', 'hits', 'product_info') END
WINDOW same_key AS (PARTITION BY report_type, client_id, day_of_data_capture, session_id, detail)
QUALIFY row_number() OVER (same_key ORDER BY fetched_at DESC, page_id DESC, row_position DESC) = 1
