SELECT min(raw_id) AS raw_id, arg_min(load_id, raw_id) AS load_id, invoice_id, count(*) AS copies,
       max(raw_id) AS last_raw_id
FROM raw_sales_data
GROUP BY invoice_id, branch, city, customer_type, gender, product_line, unit_price, quantity, tax_5_percent,
         sales_amount, sale_date, sale_time, payment, cogs, gross_margin_percentage, gross_income, rating
