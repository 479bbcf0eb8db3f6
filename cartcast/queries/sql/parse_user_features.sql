SELECT * FROM user_features WHERE day_of_data_capture >= DATE '2025-03-01'
