-- The rows of the four JSON reports in one layout. A text that is not valid JSON reads as null.
WITH stored AS (
    SELECT 'user_reports' AS table_name, 'users' AS report_type, 'users' AS entity,
           client_id, day_of_data_capture, '' AS session_id, '' AS detail, json_meta, json_data
    FROM user_reports
    UNION ALL
    SELECT 'session_reports', 'sessions', 'sessions',
           client_id, day_of_data_capture, session_id, '', json_meta, json_data
    FROM session_reports
    UNION ALL
    SELECT 'hit_reports', 'hits', 'hits',
           client_id, day_of_data_capture, session_id, date_hour_minute, json_meta, json_data
    FROM hit_reports
    UNION ALL
    SELECT 'product_reports', 'product_info', 'products',
           client_id, day_of_data_capture, session_id, product_name, json_meta, json_data
    FROM product_reports
), parsed AS (
    SELECT *, try_cast(json_meta AS JSON) AS header, try_cast(json_data AS JSON) AS record
    FROM stored
)
SELECT *,
       from_json(header -> '$.dimensions', '["VARCHAR"]') AS dimension_names,
       from_json(header -> '$.metrics', '["VARCHAR"]') AS metric_names,
       from_json(record -> '$.dimensions', '["VARCHAR"]') AS dimensions,
       from_json(record -> '$.metrics[0].values', '["VARCHAR"]') AS metric_values
FROM parsed
