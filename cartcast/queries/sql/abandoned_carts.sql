WITH additions AS (
    SELECT client_id, product_name, day_of_data_capture AS last_added,
           sum(quantity_added_to_cart) AS units
    FROM parse_product_features
    WHERE client_id <> 'UNKNOWN' AND product_adds_to_cart > 0
    GROUP BY client_id, product_name, last_added
    QUALIFY last_added = max(last_added) OVER (PARTITION BY client_id, product_name)
)
SELECT additions.*, if(isnan(transaction), NULL, transaction) AS transaction_probability
FROM additions LEFT JOIN stored_predictions USING (client_id)
WHERE NOT EXISTS (
    SELECT 1 FROM parse_product_features AS sale
    WHERE sale.client_id = additions.client_id AND sale.product_name = additions.product_name
      AND sale.item_quantity > 0 AND sale.day_of_data_capture >= last_added
)
