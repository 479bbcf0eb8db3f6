WITH pairs AS (
    SELECT report_type, client_id, day_of_data_capture, session_id, detail, page_id, row_position,
           dimension_names || metric_names AS names, dimensions || metric_values AS texts,
           unnest(range(1, least(len(names), len(texts)) + 1)) AS place
    FROM route_report_records
    JOIN read_report_pages USING (page_id, row_position, report_type, day_of_data_capture)
    WHERE dimension_names IS NOT NULL AND metric_names IS NOT NULL AND metric_values IS NOT NULL
), incoming AS (
    SELECT *, names[place] AS field_name, texts[place] AS new_value
    FROM pairs
    QUALIFY place = max(place) OVER (PARTITION BY page_id, row_position, field_name)
)
SELECT report_type, client_id, day_of_data_capture, session_id, detail, field_name,
       text AS old_value, new_value
FROM paired_fields
JOIN incoming USING (report_type, client_id, day_of_data_capture, session_id, detail, field_name)
WHERE text IS DISTINCT FROM new_value
