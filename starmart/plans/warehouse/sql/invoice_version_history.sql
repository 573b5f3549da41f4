WITH compared AS (
    SELECT *,
           struct_pack(quantity, unit_price, sales_amount, sale_date, rating) AS content,
           content IS DISTINCT FROM lag(content) OVER (PARTITION BY invoice_id ORDER BY raw_id) AS opens
    FROM raw_sales_data
    WHERE invoice_id IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY invoice_id ORDER BY raw_id))::INTEGER AS version_no
    FROM compared
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY invoice_id, version_no) AS copies FROM numbered
)
SELECT invoice_id, version_no, raw_id, quantity, unit_price, sales_amount, sale_date, rating,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY invoice_id ORDER BY raw_id) AS valid_to, copies
FROM sized
WHERE opens
