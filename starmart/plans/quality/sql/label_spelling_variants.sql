SELECT column_name, raw_value, clean_value, count(*) AS row_count,
       count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM (FROM raw_sales_data
    UNPIVOT (raw_value FOR column_name IN (branch, city, customer_type, gender, product_line, payment)))
JOIN (FROM $cleaned_rows
    UNPIVOT (clean_value FOR column_name IN (branch, city, customer_type, gender, product_line, payment)))
    USING (raw_id, column_name)
GROUP BY column_name, raw_value, clean_value
