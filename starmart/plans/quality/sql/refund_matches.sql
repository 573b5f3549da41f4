WITH invoices AS (
    SELECT *, full_date + sale_time::TIME AS moment FROM $first_rows
), refunds AS (
    SELECT r.*, s.invoice_id AS sale_invoice_id, s.total AS sale_amount, s.moment AS sale_moment
    FROM invoices r
    LEFT JOIN invoices s
        ON s.branch_name = r.branch_name AND s.city = r.city AND s.product_line = r.product_line
        AND s.unit_price = r.unit_price AND s.total > 0
        AND (s.moment, s.raw_id) < (r.moment, r.raw_id) AND s.moment >= r.moment - INTERVAL 30 DAY
    WHERE r.total < 0
    QUALIFY row_number() OVER (PARTITION BY r.invoice_id ORDER BY s.moment DESC, s.raw_id DESC) = 1
)
SELECT invoice_id AS refund_invoice_id, branch_name, city, product_line, unit_price, total AS refund_amount,
       CASE WHEN branch_name || city || product_line IS NULL OR unit_price IS NULL OR moment IS NULL THEN 'unmatchable'
            WHEN sale_invoice_id IS NULL THEN 'no_sale'
            WHEN -total > sale_amount THEN 'exceeds_sale'
            WHEN count_if(-total <= sale_amount) OVER (PARTITION BY sale_invoice_id ORDER BY moment, raw_id) > 1
                THEN 'sale_reused'
            ELSE 'matched' END AS status,
       sale_invoice_id, sale_amount, date_sub('second', sale_moment, moment) AS seconds_since_sale
FROM refunds
