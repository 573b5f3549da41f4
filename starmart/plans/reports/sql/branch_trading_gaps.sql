WITH days AS (
    SELECT branch_id, full_date, dense_rank() OVER (ORDER BY full_date) AS day_no FROM $branch_days
), calendar AS (
    SELECT DISTINCT day_no, full_date FROM days
), missed AS (
    SELECT branch_id, full_date, day_no - row_number() OVER (PARTITION BY branch_id ORDER BY day_no) AS gap_no
    FROM (SELECT branch_id, min(day_no) AS first_day FROM days GROUP BY branch_id)
    JOIN calendar ON day_no > first_day
    ANTI JOIN days USING (branch_id, day_no)
)
SELECT branch_id, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*)::INTEGER AS missed_days,
       max(full_date) = (SELECT max(full_date) FROM calendar) AS is_open
FROM missed
GROUP BY branch_id, gap_no
HAVING count(*) >= 3
