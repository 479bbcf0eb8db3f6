WITH labelled AS (
    SELECT client_id, transactions AS sold, transaction_revenue,
           unnest(['brand', 'browser']) AS dimension,
           unnest([mobile_device_branding, browser]) AS label
    FROM complete_sessions JOIN complete_users USING (client_id)
)
SELECT dimension, label,
       count(DISTINCT client_id) AS clients,
       sum(sold) AS transactions,
       sum(transaction_revenue) AS revenue,
       transactions / clients AS transactions_per_user,
       revenue / (transactions + 0.00001) AS revenue_per_transaction
FROM labelled
WHERE label IS NOT NULL
GROUP BY dimension, label
