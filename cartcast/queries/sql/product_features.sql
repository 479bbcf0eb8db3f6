-- The sound product records of all days.
SELECT client_id, day_of_data_capture, session_id, product_name, date_hour_minute,
       numbers['ga:productDetailViews'] AS product_detail_views,
       numbers['ga:cartToDetailRate'] AS cart_to_detail_rate,
       numbers['ga:itemQuantity'] AS item_quantity,
       numbers['ga:itemRevenue'] AS item_revenue,
       numbers['ga:productAddsToCart'] AS product_adds_to_cart,
       numbers['ga:productCheckouts'] AS product_checkouts,
       numbers['ga:quantityAddedToCart'] AS quantity_added_to_cart
FROM checked_records JOIN product_reports USING (client_id, day_of_data_capture, session_id)
WHERE entity = 'products' AND reason IS NULL AND detail = product_name
