WITH itemised AS (
    SELECT client_id, day_of_data_capture,
           sum(transaction_revenue) AS session_revenue, sum(transactions) AS session_transactions
    FROM parse_session_features
    GROUP BY ALL
)
SELECT client_id, day_of_data_capture,
       CASE WHEN revenue_per_user IS NULL THEN 'no_user_row'
            WHEN session_revenue IS NULL THEN 'no_sessions'
            WHEN transactions_per_user <> session_transactions THEN 'transactions'
            WHEN abs(revenue_per_user - session_revenue) > 0.01 THEN 'revenue' END AS issue,
       revenue_per_user AS user_revenue, session_revenue,
       transactions_per_user AS user_transactions, session_transactions
FROM parse_user_features FULL JOIN itemised USING (client_id, day_of_data_capture)
WHERE issue IS NOT NULL
