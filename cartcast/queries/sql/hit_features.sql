-- The sound hit records of all days.
SELECT client_id, day_of_data_capture, session_id, detail AS date_hour_minute,
       numbers['ga:timeOnPage'] AS time_on_page
FROM checked_records
WHERE entity = 'hits' AND reason IS NULL
