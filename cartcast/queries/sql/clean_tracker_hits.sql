SELECT hit_id, client_id, day_of_data_capture, session_id, date_hour_minute, hit_position,
       is_pageview, cents / 100 AS revenue
FROM reportable_hits
