-- Each labelled session of a known client, with the stage and the day of the next one.
SELECT *, lead(stage_name) OVER history AS next_stage,
       lead(day_of_data_capture) OVER history AS next_day
FROM session_stage_labels
WHERE client_id <> 'UNKNOWN'
WINDOW history AS (PARTITION BY client_id ORDER BY session_id, day_of_data_capture)
