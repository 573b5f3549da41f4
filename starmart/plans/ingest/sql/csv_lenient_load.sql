SELECT * EXCLUDE (line, fault) FROM $csv_records
