WITH sales AS (
    SELECT branch_id, full_date + TRY_CAST(sale_time AS TIME) AS moment, total
    FROM sales_fact JOIN branch_dim USING (branch_id) JOIN date_dim USING (date_id) JOIN time_dim USING (time_id)
    WHERE full_date IS NOT NULL AND regexp_full_match(sale_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
), stretches AS (
    SELECT branch_id, date_trunc('month', moment)::DATE AS month_start, moment AS window_start,
           count(*) OVER stretch AS invoices, sum(total) OVER stretch AS total_sales
    FROM sales
    WINDOW stretch AS (
        PARTITION BY branch_id ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING)
)
SELECT * FROM stretches
QUALIFY row_number() OVER (PARTITION BY branch_id, month_start ORDER BY invoices DESC, window_start) = 1
