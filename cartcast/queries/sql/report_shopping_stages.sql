WITH reached AS (
    SELECT client_id, day_of_data_capture, session_id,
           unnest(['ALL_VISITS', CASE shop_action
               WHEN 'detail' THEN 'PRODUCT_VIEW' WHEN 'add' THEN 'ADD_TO_CART'
               WHEN 'checkout' THEN 'CHECKOUT' WHEN 'purchase' THEN 'TRANSACTION' END
           ]) AS shopping_stage,
           count(*) FILTER (is_pageview)
               OVER (PARTITION BY client_id, day_of_data_capture, session_id) AS pageviews
    FROM reportable_hits
)
SELECT DISTINCT * FROM reached WHERE shopping_stage IS NOT NULL
