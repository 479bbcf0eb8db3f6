-- The figures that approx_daily_clients estimates.
WITH labelled AS (
    SELECT client_id, day_of_data_capture::TEXT AS day,
           unnest(['browser', 'brand']) AS dimension,
           coalesce(unnest([browser, mobile_device_branding]), '(not set)') AS label
    FROM distinct_hits
    WHERE client_id IS NOT NULL
)
SELECT dimension, label, coalesce(day, 'all') AS period, count(DISTINCT client_id) AS clients
FROM labelled
GROUP BY dimension, label, ROLLUP (day)
