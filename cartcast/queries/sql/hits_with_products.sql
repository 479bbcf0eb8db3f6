SELECT client_id, day_of_data_capture, session_id, date_hour_minute,
       coalesce(product_name, '') AS product_name,
       time_on_page,
       coalesce(product_detail_views, 0) AS product_detail_views,
       coalesce(cart_to_detail_rate, 0) AS cart_to_detail_rate,
       coalesce(item_quantity, 0) AS item_quantity,
       coalesce(item_revenue, 0) AS item_revenue,
       coalesce(product_adds_to_cart, 0) AS product_adds_to_cart,
       coalesce(product_checkouts, 0) AS product_checkouts,
       coalesce(quantity_added_to_cart, 0) AS quantity_added_to_cart
FROM parse_hit_features
LEFT JOIN parse_product_features
    USING (client_id, day_of_data_capture, session_id, date_hour_minute)
