SELECT raw_id, invoice_id, sale_time, hour_num, minute_num, am_pm, time_bucket
FROM $staged_rows
WHERE sale_time IS NOT NULL
