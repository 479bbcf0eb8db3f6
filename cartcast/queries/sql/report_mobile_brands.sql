SELECT client_id, day_of_data_capture, mobile_device_branding,
       count(DISTINCT session_id) AS sessions
FROM reportable_hits
WHERE mobile_device_branding IS NOT NULL
GROUP BY ALL
