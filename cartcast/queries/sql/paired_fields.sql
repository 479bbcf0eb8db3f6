-- Each name of a stored record with the last value that it is paired with.
WITH pairs AS (
    SELECT entity, report_type, client_id, day_of_data_capture, session_id, detail,
           dimension_names || metric_names AS names, dimensions || metric_values AS texts,
           unnest(range(1, least(len(names), len(texts)) + 1)) AS place
    FROM json_records
    WHERE dimension_names IS NOT NULL AND metric_names IS NOT NULL
      AND dimensions IS NOT NULL AND metric_values IS NOT NULL
)
SELECT * EXCLUDE (names, texts, place), names[place] AS field_name, texts[place] AS text
FROM pairs
QUALIFY place = max(place) OVER (
    PARTITION BY entity, client_id, day_of_data_capture, session_id, detail, field_name)
