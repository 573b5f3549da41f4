SELECT file_path, record_no, fault AS reason, line AS record_text FROM $csv_records WHERE fault IS NOT NULL
