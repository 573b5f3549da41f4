SELECT invoice_id, total, row_number() OVER ranking AS sales_rank, sum(total) OVER ranking AS running_sales,
       running_sales::DOUBLE / sum(total) OVER () AS running_share
FROM sales_fact
WHERE total > 0
WINDOW ranking AS (ORDER BY total DESC, invoice_id)
