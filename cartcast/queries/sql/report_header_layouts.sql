WITH layouts AS (
    SELECT table_name,
           coalesce(array_to_string(dimension_names, ','), '') AS dimension_names,
           coalesce(array_to_string(metric_names, ','), '') AS metric_names,
           count(*) AS records,
           min(day_of_data_capture) AS first_day,
           max(day_of_data_capture) AS last_day
    FROM json_records
    GROUP BY 1, 2, 3
)
SELECT *, row_number() OVER (
    PARTITION BY table_name ORDER BY records DESC, dimension_names, metric_names) = 1 AS is_usual
FROM layouts
