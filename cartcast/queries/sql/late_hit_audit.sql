WITH marked AS (
    SELECT *, epoch_us(received_at) > epoch_us(day_of_data_capture + INTERVAL 25 HOUR) AS late,
           bool_and(late) OVER (PARTITION BY client_id, day_of_data_capture, session_id) AS missed
    FROM reportable_hits
)
SELECT day_of_data_capture,
       count(*) AS hits,
       count(*) FILTER (late) AS late_hits,
       count(DISTINCT (client_id, session_id)) FILTER (missed) AS missed_sessions,
       count(DISTINCT (client_id, session_id)) FILTER (late AND NOT missed) AS partial_sessions,
       sum(if(late, cents, 0)) / 100 AS late_revenue,
       max(received_at) AS last_arrival
FROM marked
GROUP BY ALL
