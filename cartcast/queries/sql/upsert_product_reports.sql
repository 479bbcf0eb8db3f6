WITH incoming AS (
    SELECT client_id, day_of_data_capture, session_id, detail AS product_name,
           page_id, attribute, metric_values AS new_values
    FROM route_report_records
    JOIN read_report_pages USING (page_id, row_position, report_type, day_of_data_capture)
    WHERE report_type = 'product_info'
)
SELECT client_id, day_of_data_capture, session_id, product_name,
       if(page_id IS NULL, date_hour_minute, attribute) AS date_hour_minute,
       if(page_id IS NULL,
          from_json(try_cast(json_data AS JSON) -> '$.metrics[0].values', '["VARCHAR"]'),
          new_values) AS metric_values,
       CASE WHEN page_id IS NULL THEN 'stored'
            WHEN product_reports.client_id IS NULL THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM product_reports
FULL JOIN incoming USING (client_id, day_of_data_capture, session_id, product_name)
