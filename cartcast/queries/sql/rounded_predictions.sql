-- The stored predictions with four decimals. printf rounds the exact value, halves to even.
SELECT client_id, prediction_date,
       printf('%.4f', all_visits)::DOUBLE AS all_visits,
       printf('%.4f', product_view)::DOUBLE AS product_view,
       printf('%.4f', add_to_cart)::DOUBLE AS add_to_cart,
       printf('%.4f', checkout_with_add_to_cart)::DOUBLE AS checkout_with_add_to_cart,
       printf('%.4f', checkout_without_add_to_cart)::DOUBLE AS checkout_without_add_to_cart,
       printf('%.4f', transaction)::DOUBLE AS transaction
FROM stored_predictions
