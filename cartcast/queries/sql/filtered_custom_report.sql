SELECT coalesce(country, '(not set)') AS country,
       coalesce(browser, '(not set)') AS browser,
       count(DISTINCT (client_id, day_of_data_capture, session_id)) AS sessions,
       count(DISTINCT client_id) AS clients,
       count(*) FILTER (is_pageview) AS pageviews,
       count(*) FILTER (shop_action = 'add') AS cart_hits
FROM reportable_hits
WHERE day_of_data_capture BETWEEN DATE '2025-05-05' AND DATE '2025-05-25'
  AND device_category IN ('mobile', 'tablet') AND starts_with(page_path, '/p/')
GROUP BY ALL
HAVING sessions >= 2
