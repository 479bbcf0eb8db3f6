WITH starts AS (
    SELECT client_id, min(day_of_data_capture) AS start_day,
           date_trunc('week', start_day)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_clients
    FROM session_indexes
    WHERE session_index = 1 AND client_id <> 'UNKNOWN'
    GROUP BY client_id
)
SELECT cohort_week, ((day_of_data_capture - cohort_week) // 7)::INT AS weeks_later, cohort_clients,
       count(DISTINCT client_id) AS active_clients,
       count(DISTINCT client_id) FILTER (shopping_stage = 'TRANSACTION') AS buying_clients,
       active_clients / cohort_clients AS retention
FROM session_indexes
JOIN starts USING (client_id)
LEFT JOIN stage_reports USING (client_id, day_of_data_capture, session_id)
WHERE day_of_data_capture >= start_day
GROUP BY cohort_week, weeks_later, cohort_clients
