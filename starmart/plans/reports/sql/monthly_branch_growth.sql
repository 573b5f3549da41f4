WITH months AS (
    SELECT branch_name, date_trunc('month', full_date)::DATE AS month_start, sum(total_sales) AS total_sales
    FROM $branch_days
    GROUP BY ALL
)
SELECT now.*, m.total_sales AS prior_month_sales, y.total_sales AS prior_year_sales,
       CASE WHEN m.total_sales > 0 THEN now.total_sales::DOUBLE / m.total_sales END AS month_ratio,
       CASE WHEN y.total_sales > 0 THEN now.total_sales::DOUBLE / y.total_sales END AS year_ratio
FROM months now
LEFT JOIN months m
    ON m.branch_name IS NOT DISTINCT FROM now.branch_name AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.branch_name IS NOT DISTINCT FROM now.branch_name AND y.month_start = now.month_start - INTERVAL 1 YEAR
