-- Each client's sound user records of the window, folded into one row.
SELECT client_id, count(*) AS days, max(day_of_data_capture) AS last_day,
       first(device_category ORDER BY day_of_data_capture) AS device_category,
       first(browser ORDER BY day_of_data_capture) AS browser,
       sum(revenue_per_user) AS revenue_per_user,
       sum(transactions_per_user) AS transactions_per_user
FROM parse_user_features
GROUP BY client_id
