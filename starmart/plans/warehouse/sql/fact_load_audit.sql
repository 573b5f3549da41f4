WITH marked AS (
    SELECT load_id, complete,
           complete AND invoice_id NOT IN (SELECT invoice_id FROM sales_fact)
               AND row_number() OVER (PARTITION BY invoice_id, complete ORDER BY load_id) = 1 AS inserts
    FROM $staged_rows
), loads AS (
    SELECT load_id, count(*) AS raw_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
           count(*) FILTER (inserts) AS inserted, count(*) FILTER (complete AND NOT inserts) AS skipped
    FROM marked
    GROUP BY load_id
)
SELECT *,
       ((SELECT count(*) FROM sales_fact) + sum(inserted) OVER (ORDER BY load_id) - inserted)::BIGINT AS facts_before,
       ((SELECT count(*) FROM sales_fact) + sum(inserted) OVER (ORDER BY load_id))::BIGINT AS facts_after
FROM loads
