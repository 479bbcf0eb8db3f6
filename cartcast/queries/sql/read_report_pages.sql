WITH entries AS (
    SELECT *, unnest(report -> '$.data.rows[*]') AS record,
           generate_subscripts(report -> '$.data.rows[*]', 1)::INT AS row_position
    FROM opened_pages
)
SELECT page_id, row_position, report_type, day_of_data_capture,
       from_json(report -> '$.columnHeader.dimensions', '["VARCHAR"]') AS dimension_names,
       [entry.name FOR entry IN from_json(
           report -> '$.columnHeader.metricHeader.metricHeaderEntries', '[{"name": "VARCHAR"}]')
       ] AS metric_names,
       from_json(record -> '$.dimensions', '["VARCHAR"]') AS dimensions,
       from_json(record -> '$.metrics[0].values', '["VARCHAR"]') AS metric_values
FROM entries
