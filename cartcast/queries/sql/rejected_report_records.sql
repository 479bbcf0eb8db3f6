SELECT entity, client_id, day_of_data_capture, session_id, detail, reason,
       field_at_fault AS field_name
FROM checked_records
WHERE reason IS NOT NULL AND day_of_data_capture >= DATE '2025-03-01'
