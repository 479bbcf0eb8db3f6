SELECT * EXCLUDE (versions) FROM last_records
