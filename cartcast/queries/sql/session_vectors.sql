SELECT client_id, day_of_data_capture, session_id,
       row_number() OVER (
           PARTITION BY client_id ORDER BY session_id, day_of_data_capture
       )::INT AS session_position,
       scaled || [search_used IS NOT DISTINCT FROM 'Visits With Site Search',
                  search_used IS NOT DISTINCT FROM 'Visits Without Site Search',
                  session_index = 1, session_index > 1]::DOUBLE[] AS session_features,
       [(stage_name = slot)::DOUBLE
        FOR slot IN ['product_view', 'all_visits', 'add_to_cart', 'transaction',
                     'checkout_with_add_to_cart', 'checkout_without_add_to_cart']] AS stage_vector
FROM scaled_inputs
JOIN complete_sessions USING (client_id, day_of_data_capture, session_id)
JOIN session_stage_labels USING (client_id, day_of_data_capture, session_id)
WHERE level = 'session'
