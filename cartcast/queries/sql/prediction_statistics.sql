WITH flagged AS (
    SELECT prediction_date,
           [p > 0.5 AND NOT isnan(p)
            FOR p IN [all_visits, product_view, add_to_cart, checkout_with_add_to_cart,
                      checkout_without_add_to_cart, transaction]] AS above
    FROM stored_predictions
    WHERE prediction_date IS NOT NULL
)
SELECT prediction_date,
       count(*) AS total_predictions,
       count(*) FILTER (above[1]) AS all_visits,
       count(*) FILTER (above[2]) AS product_view,
       count(*) FILTER (above[3]) AS add_to_cart,
       count(*) FILTER (above[4]) AS checkout_with_add_to_cart,
       count(*) FILTER (above[5]) AS checkout_without_add_to_cart,
       count(*) FILTER (above[6]) AS transaction
FROM flagged
GROUP BY prediction_date
