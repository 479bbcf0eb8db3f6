WITH candidates AS (
    SELECT client_id, unnest(range(6)) AS place,
           unnest(['all_visits', 'product_view', 'add_to_cart', 'checkout_with_add_to_cart',
                   'checkout_without_add_to_cart', 'transaction']) AS stage,
           unnest([all_visits, product_view, add_to_cart, checkout_with_add_to_cart,
                   checkout_without_add_to_cart, transaction]) AS probability
    FROM rounded_predictions
), winners AS (
    SELECT *
    FROM candidates
    WHERE probability > 0.5 AND NOT isnan(probability)
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY probability DESC, place) = 1
)
SELECT client_id, coalesce(stage, 'n/a') AS top_stage, probability AS top_probability,
       if(top_stage IN ('all_visits', 'product_view'), 'n/a', top_stage) AS decision,
       if(decision = 'n/a', 'general', 'cart') AS message
FROM stored_predictions LEFT JOIN winners USING (client_id)
