WITH reached AS (
    SELECT client_id, day_of_data_capture, session_id,
           string_agg(DISTINCT shopping_stage, '|' ORDER BY shopping_stage) AS stages
    FROM stage_reports
    GROUP BY ALL
), labels (stages, label, name) AS (
    VALUES
        ('TRANSACTION', 'TRANSACTION', 'transaction'),
        ('PRODUCT_VIEW', 'ALL_VISITS|PRODUCT_VIEW', 'product_view'),
        ('ALL_VISITS|PRODUCT_VIEW', NULL, 'product_view'),
        ('ADD_TO_CART|ALL_VISITS|PRODUCT_VIEW', NULL, 'add_to_cart'),
        ('ADD_TO_CART|ALL_VISITS|CHECKOUT|PRODUCT_VIEW', NULL, 'checkout_with_add_to_cart'),
        ('ALL_VISITS|CHECKOUT|PRODUCT_VIEW', NULL, 'checkout_without_add_to_cart')
)
SELECT client_id, day_of_data_capture, session_id,
       coalesce(label, labels.stages, 'ALL_VISITS') AS shopping_stage,
       coalesce(name, 'all_visits') AS stage_name
FROM reached
LEFT JOIN labels
    ON labels.stages = if(contains(reached.stages, 'TRANSACTION'), 'TRANSACTION', reached.stages)
