WITH controls (entity, field_name) AS (
    VALUES ('users', 'ga:revenuePerUser'), ('sessions', 'ga:transactionRevenue'),
           ('hits', 'ga:timeOnPage'), ('products', 'ga:itemRevenue')
)
SELECT entity, day_of_data_capture,
       count(*) - count(reason) AS accepted,
       count(reason) AS rejected,
       coalesce(sum(numbers[field_name]) FILTER (reason IS NULL), 0) AS amount
FROM checked_records JOIN controls USING (entity)
WHERE day_of_data_capture >= DATE '2025-03-01'
GROUP BY ALL
