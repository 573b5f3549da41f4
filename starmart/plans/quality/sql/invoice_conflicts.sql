WITH copies AS (
    SELECT invoice_id, raw_id,
           [branch, city, customer_type, gender, product_line, unit_price::VARCHAR, quantity::VARCHAR,
            tax_5_percent::VARCHAR, sales_amount::VARCHAR, sale_date::VARCHAR, sale_time, payment, cogs::VARCHAR,
            gross_margin_percentage::VARCHAR, gross_income::VARCHAR, rating::VARCHAR] AS content
    FROM $cleaned_rows
), invoices AS (
    SELECT invoice_id, count(*) AS copies, list(DISTINCT content) AS contents,
           min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id
    FROM copies
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT invoice_id, copies, len(contents) AS versions,
       array_to_string(list_filter(
           ['branch', 'city', 'customer_type', 'gender', 'product_line', 'unit_price', 'quantity', 'tax_5_percent',
            'sales_amount', 'sale_date', 'sale_time', 'payment', 'cogs', 'gross_margin_percentage',
            'gross_income', 'rating'],
           lambda name, i: list_bool_or([other[i] IS DISTINCT FROM contents[1][i] FOR other IN contents])
       ), ',') AS differing_columns,
       first_raw_id, last_raw_id
FROM invoices
WHERE len(contents) > 1
