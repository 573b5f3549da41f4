SELECT * EXCLUDE (line, coerced_fields, fault)
FROM $csv_records
QUALIFY count(fault) OVER (PARTITION BY file_path) = 0
