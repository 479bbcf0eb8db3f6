WITH both_windows AS (
    SELECT day_of_data_capture <= DATE '2025-03-01' AS is_old,
           * EXCLUDE (client_id, day_of_data_capture, session_id, search_used)
    FROM session_features
    WHERE day_of_data_capture BETWEEN DATE '2025-01-01' AND DATE '2025-04-30'
    -- A row of nulls, so that a feature without values is listed too.
    UNION ALL BY NAME SELECT true AS is_old
), shares AS (
    SELECT feature, if(is_old, x, NULL) AS earlier, if(is_old, NULL, x) AS later,
           count(earlier) OVER up_to / nullif(count(earlier) OVER whole, 0)
               - count(later) OVER up_to / nullif(count(later) OVER whole, 0) AS gap
    FROM both_windows UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE is_old)))
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(earlier) AS training_count, count(later) AS prediction_count,
       avg(earlier) AS training_mean, avg(later) AS prediction_mean, max(abs(gap)) AS distance
FROM shares
GROUP BY feature
