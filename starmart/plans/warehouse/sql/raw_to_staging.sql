SELECT raw_id, invoice_id, branch_name, city, customer_type, gender, rating,
       full_date, day_num, month_num, year_num, weekday, sale_time, hour_num, minute_num, am_pm, time_bucket,
       payment_method, product_line, unit_price, quantity, tax, total, cogs, gross_income, gross_margin_percentage
FROM $staged_rows
