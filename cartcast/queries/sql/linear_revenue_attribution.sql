WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (transactions > 0) OVER (
        PARTITION BY client_id ORDER BY session_id, day_of_data_capture
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS number
    FROM parse_session_features
    WHERE client_id <> 'UNKNOWN'
)
SELECT client_id, day_of_data_capture, session_id, number::INT AS journey,
       (count(*) OVER whole_journey)::INT AS journey_sessions,
       bool_or(transactions > 0) OVER whole_journey AS converted,
       sum(if(transactions > 0, transaction_revenue, 0)) OVER whole_journey / journey_sessions
           AS credited_revenue
FROM numbered
WINDOW whole_journey AS (PARTITION BY client_id, number)
