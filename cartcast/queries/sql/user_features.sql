-- The sound user records of all days.
SELECT client_id, day_of_data_capture,
       texts['ga:deviceCategory'] AS device_category,
       texts['ga:browser'] AS browser,
       numbers['ga:revenuePerUser'] AS revenue_per_user,
       numbers['ga:transactionsPerUser'] AS transactions_per_user
FROM checked_records
WHERE entity = 'users' AND reason IS NULL
