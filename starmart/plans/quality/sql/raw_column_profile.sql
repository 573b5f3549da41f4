WITH texts AS (
    SELECT column_name, content
    FROM raw_sales_data
    UNPIVOT (content FOR column_name IN (
        invoice_id, branch, city, customer_type, gender, product_line, sale_time, payment))
), numbers AS (
    SELECT column_name, content
    FROM raw_sales_data
    UNPIVOT (content FOR column_name IN (
        unit_price, quantity, tax_5_percent, sales_amount, cogs, gross_margin_percentage, gross_income, rating))
), invoice_columns AS (
    SELECT column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (raw_id, load_id, loaded_at) FROM raw_sales_data)
)
SELECT column_name, (SELECT count(*) FROM raw_sales_data) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count,
       count(*) FILTER (regexp_full_match(content, '[\t-\r\x1c-\x1f\x85\pZ]*')) AS blank_count,
       max(length(content))::INTEGER AS max_length
FROM invoice_columns LEFT JOIN texts USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, (SELECT count(*) FROM raw_sales_data) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count, min(content) AS min_value, max(content) AS max_value
FROM invoice_columns LEFT JOIN numbers USING (column_name)
WHERE column_type NOT IN ('VARCHAR', 'DATE')
GROUP BY column_name
UNION ALL BY NAME
SELECT 'sale_date' AS column_name, count(*) - count(sale_date) AS null_count,
       count(DISTINCT sale_date) AS distinct_count
FROM raw_sales_data
