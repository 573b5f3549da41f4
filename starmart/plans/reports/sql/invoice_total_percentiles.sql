SELECT branch_name, n AS invoices,
       totals[(n * 25 + 99) // 100] AS p25, totals[(n * 50 + 99) // 100] AS p50, totals[(n * 75 + 99) // 100] AS p75,
       totals[(n * 90 + 99) // 100] AS p90, totals[(n * 99 + 99) // 100] AS p99
FROM (
    SELECT branch_name, count(*) AS n, list(total ORDER BY total) AS totals
    FROM sales_fact JOIN branch_dim USING (branch_id)
    WHERE total IS NOT NULL
    GROUP BY branch_name
)
