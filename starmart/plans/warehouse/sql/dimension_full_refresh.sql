WITH members AS (
    SELECT (SELECT coalesce(max(product_id), 0) FROM product_dim)
        + row_number() OVER (ORDER BY min(raw_id)) AS product_id,
           product_line, arg_min_null(unit_price, raw_id) AS unit_price
    FROM $staged_rows
    WHERE (length(product_line) > 100) IS NOT TRUE
    GROUP BY product_line
)
SELECT *, (SELECT count(*) FROM sales_fact JOIN product_dim d USING (product_id)
    WHERE d.product_line = m.product_line) AS facts
FROM members m
UNION ALL
SELECT *, (SELECT count(*) FROM sales_fact f WHERE f.product_id = d.product_id)
FROM product_dim d
WHERE NOT EXISTS (FROM members)
