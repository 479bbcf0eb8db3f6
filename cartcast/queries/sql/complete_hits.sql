-- The hit rows of complete sessions.
SELECT *
FROM hits_with_products
SEMI JOIN complete_sessions USING (client_id, day_of_data_capture, session_id)
