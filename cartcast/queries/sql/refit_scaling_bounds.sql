WITH trained_on AS (
    SELECT * EXCLUDE (client_id, day_of_data_capture, session_id, search_used, date_hour_minute,
                      product_name)
    FROM (
        SELECT * FROM session_features
        UNION ALL BY NAME SELECT * FROM hit_features
        UNION ALL BY NAME SELECT * FROM product_features
        -- A row of nulls, so that a feature without values is listed too.
        UNION ALL BY NAME SELECT DATE '2025-01-01' AS day_of_data_capture
    )
    WHERE day_of_data_capture BETWEEN DATE '2025-01-01' AND DATE '2025-03-01'
)
SELECT feature, count(x) AS value_count, min(x) AS low, max(x) AS high,
       list(x ORDER BY x NULLS LAST)[(99 * count(x) + 99) // 100] AS p99
FROM trained_on UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
GROUP BY feature
