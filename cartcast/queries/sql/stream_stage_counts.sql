SELECT day_of_data_capture, stage_name, count(*) AS sessions FROM session_stage_labels GROUP BY ALL
