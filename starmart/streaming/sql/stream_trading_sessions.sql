WITH sales AS (
    SELECT branch_name, city, total, full_date + sale_time::TIME AS moment,
           moment - lag(moment) OVER (PARTITION BY branch_name, city ORDER BY moment) > INTERVAL 30 MINUTE AS paused
    FROM $staged_rows
    WHERE branch_name IS NOT NULL AND city IS NOT NULL AND full_date IS NOT NULL AND sale_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY branch_name, city ORDER BY moment) AS session_no FROM sales
)
SELECT branch_name, city, min(moment) AS first_sale, max(moment) AS last_sale, count(*) AS row_count,
       sum(total) AS total_sales
FROM numbered
GROUP BY branch_name, city, session_no
