-- The measures of every user, session and hit that the network sees, before and after scaling.
WITH unscaled AS (
    SELECT 'user' AS level, client_id,
           [session_count, brand.transactions_per_user, brand.revenue_per_transaction,
            web.transactions_per_user, web.revenue_per_transaction] AS measures
    FROM complete_users
    JOIN brand_browser_rates AS brand
        ON brand.dimension = 'brand' AND brand.label = mobile_device_branding
    JOIN brand_browser_rates AS web ON web.dimension = 'browser' AND web.label = browser
    UNION ALL BY NAME
    SELECT 'session' AS level, client_id, day_of_data_capture, session_id,
           [session_duration, unique_page_views, transactions, transaction_revenue,
            unique_purchases, days_since_last_session, search_result_views, search_uniques,
            search_depth, search_refinements] AS measures
    FROM complete_sessions
    UNION ALL BY NAME
    SELECT 'hit' AS level, client_id, day_of_data_capture, session_id, date_hour_minute,
           [time_on_page, product_detail_views, cart_to_detail_rate, item_quantity, item_revenue,
            product_adds_to_cart, product_checkouts, quantity_added_to_cart] AS measures
    FROM complete_hits
)
SELECT *, list_transform(
    measures, lambda x, i: least(1, greatest(0, (x - lows[i]) / (highs[i] - lows[i])))) AS scaled
FROM unscaled JOIN input_bounds USING (level)
