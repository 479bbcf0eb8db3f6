SELECT client_id,
       scaled || [(device_category IS NOT DISTINCT FROM device)::DOUBLE
                  FOR device IN ['mobile', 'desktop', 'tablet']] AS user_features
FROM scaled_inputs JOIN complete_users USING (client_id)
WHERE level = 'user'
