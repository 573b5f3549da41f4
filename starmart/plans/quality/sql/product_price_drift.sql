WITH months AS (
    SELECT product_line, date_trunc('month', full_date)::DATE AS month_start, count(*) AS invoices,
           min(unit_price) AS min_price, max(unit_price) AS max_price, avg(unit_price) AS avg_price
    FROM $first_rows
    WHERE product_line IS NOT NULL AND full_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT product_line, arg_min_null(unit_price, product_id) AS stored_price FROM product_dim GROUP BY product_line
)
SELECT *, avg_price / nullif(stored_price, 0) AS price_ratio FROM months LEFT JOIN prices USING (product_line)
