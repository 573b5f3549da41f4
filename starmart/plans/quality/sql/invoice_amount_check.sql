SELECT raw_id, rule_name, invoice_id, stated AS stated_amount, round(expected, 10)::DECIMAL(38, 10) AS expected_amount
FROM (
    SELECT raw_id, 'cogs' AS rule_name, invoice_id, cogs AS stated, (unit_price * quantity)::DECIMAL(38, 12) AS expected
    FROM raw_sales_data
    UNION ALL
    SELECT raw_id, 'tax_5_percent', invoice_id, tax_5_percent, cogs * 0.05 FROM raw_sales_data
    UNION ALL
    SELECT raw_id, 'sales_amount', invoice_id, sales_amount, cogs + tax_5_percent FROM raw_sales_data
)
WHERE abs(stated - expected) > 0.01
