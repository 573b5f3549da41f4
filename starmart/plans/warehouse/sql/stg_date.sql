SELECT raw_id, invoice_id, full_date, day_num, month_num, year_num, weekday
FROM $staged_rows
