SELECT stage_name AS from_stage, coalesce(next_stage, 'exit') AS to_stage,
       count(*) AS transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_stage) AS share,
       avg(next_day - day_of_data_capture) AS mean_gap_days
FROM session_steps
GROUP BY from_stage, to_stage
