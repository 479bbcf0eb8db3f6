SELECT * FROM last_records
