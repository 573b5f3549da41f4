SELECT branch_name, product_line, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM $staged_rows
WHERE branch_name IS NOT NULL AND product_line IS NOT NULL
GROUP BY branch_name, product_line
QUALIFY approx_rows * 200 >= total_rows
