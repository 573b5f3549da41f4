-- The cleaned rows under their warehouse names, with a null for an invalid time, and whether they can become facts.
WITH renamed AS (
    SELECT * REPLACE (
                 CASE WHEN regexp_full_match(sale_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     THEN sale_time END AS sale_time)
             RENAME (branch AS branch_name, tax_5_percent AS tax, sales_amount AS total, sale_date AS full_date,
                     payment AS payment_method),
           (length(branch) > 50 OR length(city) > 50 OR length(customer_type) > 20 OR length(gender) > 10
               OR length(product_line) > 100 OR length(payment) > 20) IS TRUE AS too_long
    FROM $cleaned_rows
)
SELECT *,
       day(full_date)::INTEGER AS day_num,
       month(full_date)::INTEGER AS month_num,
       year(full_date)::INTEGER AS year_num,
       dayname(full_date) AS weekday,
       hour(sale_time::TIME)::INTEGER AS hour_num,
       minute(sale_time::TIME)::INTEGER AS minute_num,
       CASE WHEN sale_time < '12' THEN 'AM' WHEN sale_time >= '12' THEN 'PM' END AS am_pm,
       CASE WHEN sale_time < '06' OR sale_time >= '21' THEN 'Night'
            WHEN sale_time < '12' THEN 'Morning'
            WHEN sale_time < '17' THEN 'Afternoon'
            WHEN sale_time < '21' THEN 'Evening' END AS time_bucket,
       invoice_id IS NOT NULL AND branch_name IS NOT NULL AND city IS NOT NULL AND customer_type IS NOT NULL
           AND product_line IS NOT NULL AND full_date IS NOT NULL AND sale_time IS NOT NULL
           AND payment_method IS NOT NULL AND NOT too_long AS complete
FROM renamed
