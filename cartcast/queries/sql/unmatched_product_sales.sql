SELECT day_of_data_capture,
       CASE WHEN date_hour_minute IS NULL THEN 'no_minute'
            WHEN time_on_page IS NULL THEN 'no_hit'
            ELSE 'matched' END AS outcome,
       count(*) AS product_rows, sum(item_quantity) AS units, sum(item_revenue) AS revenue
FROM parse_product_features
LEFT JOIN parse_hit_features USING (client_id, day_of_data_capture, session_id, date_hour_minute)
GROUP BY ALL
