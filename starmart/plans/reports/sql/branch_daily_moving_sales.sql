WITH calendar AS (
    SELECT branch_id, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM $branch_days
    GROUP BY branch_id
), series AS (
    SELECT branch_id, full_date, coalesce(invoices, 0) AS invoices, coalesce(total_sales, 0) AS total_sales
    FROM calendar LEFT JOIN $branch_days USING (branch_id, full_date)
)
SELECT *,
       avg(total_sales) OVER (PARTITION BY branch_id ORDER BY full_date ROWS 6 PRECEDING) AS avg_7_days,
       sum(total_sales) OVER (PARTITION BY branch_id, year(full_date) ORDER BY full_date) AS year_to_date
FROM series
