SELECT * EXCLUDE (record_no) FROM $source_to_raw
