WITH entries AS (
    SELECT client_id, day_of_data_capture, session_id, date_hour_minute, shop_action,
           unnest(products, recursive := true)
    FROM reportable_hits
    WHERE shop_action IN ('detail', 'add', 'checkout', 'purchase')
)
SELECT client_id, day_of_data_capture, session_id, date_hour_minute, name AS product_name,
       count(*) FILTER (shop_action = 'detail') AS product_detail_views,
       count(*) FILTER (shop_action = 'add') AS product_adds_to_cart,
       count(*) FILTER (shop_action = 'checkout') AS product_checkouts,
       coalesce(sum(quantity) FILTER (shop_action = 'add'), 0)::BIGINT AS quantity_added_to_cart,
       coalesce(sum(quantity) FILTER (shop_action = 'purchase'), 0)::BIGINT AS item_quantity,
       coalesce(sum(quantity::HUGEINT * price_cents) FILTER (shop_action = 'purchase'), 0) / 100
           AS item_revenue,
       coalesce(100 * product_adds_to_cart / nullif(product_detail_views, 0), 0)
           AS cart_to_detail_rate
FROM entries
WHERE name IS NOT NULL
GROUP BY client_id, day_of_data_capture, session_id, date_hour_minute, name
