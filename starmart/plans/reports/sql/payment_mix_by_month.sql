WITH facts AS (
    SELECT date_trunc('month', full_date)::DATE AS month_start, payment_method
    FROM sales_fact JOIN payment_dim USING (payment_id) JOIN date_dim USING (date_id)
    WHERE full_date IS NOT NULL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT month_start) FROM facts)) AS month_start, payment_method
    FROM (SELECT DISTINCT payment_method FROM facts)
)
SELECT month_start, payment_method, count(*) - 1 AS num_transactions,
       (count(*) - 1) / sum(count(*) - 1) OVER (PARTITION BY month_start) AS invoice_share
FROM (FROM grid UNION ALL FROM facts)
GROUP BY month_start, payment_method
