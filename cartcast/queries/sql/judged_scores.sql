-- Each stored probability, and whether the client's next session had that stage.
WITH outcomes AS (
    SELECT stored_predictions.* EXCLUDE (prediction_date), stage_name AS outcome
    FROM stored_predictions JOIN session_stage_labels USING (client_id)
    WHERE day_of_data_capture > prediction_date
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY day_of_data_capture, session_id) = 1
)
SELECT stage_name, client_id, score, outcome = stage_name AS positive
FROM outcomes UNPIVOT (score FOR stage_name IN (COLUMNS(* EXCLUDE (client_id, outcome))))
WHERE NOT isnan(score)
