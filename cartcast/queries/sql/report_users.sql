SELECT client_id, day_of_data_capture,
       coalesce(device_category, '(not set)') AS device_category,
       coalesce(browser, '(not set)') AS browser,
       coalesce(city, '(not set)') AS city,
       coalesce(country, '(not set)') AS country,
       sum(cents) / 100 AS revenue_per_user,
       count(*) FILTER (is_purchase) AS transactions_per_user,
       count(DISTINCT session_id) AS sessions
FROM reportable_hits
GROUP BY ALL
