SELECT branch_id, full_date, total_sales,
       (count(*) OVER baseline)::INTEGER AS baseline_days,
       avg(total_sales) OVER baseline AS baseline_mean,
       stddev_samp(total_sales) OVER baseline AS baseline_sd,
       (total_sales - baseline_mean) / baseline_sd AS z_score
FROM $branch_days
WHERE total_sales IS NOT NULL
WINDOW baseline AS (
    PARTITION BY branch_id ORDER BY full_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 7 AND baseline_sd > 0 AND abs(z_score) > 3
