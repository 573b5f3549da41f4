SELECT raw_id, column_name, length(content)::INTEGER AS text_length, max_length
FROM $cleaned_rows
UNPIVOT (content FOR column_name IN (invoice_id, branch, city, customer_type, gender, product_line, payment))
JOIN (
    VALUES ('invoice_id', 15), ('branch', 50), ('city', 50), ('customer_type', 20), ('gender', 10),
           ('product_line', 100), ('payment', 20)
) widths (column_name, max_length) USING (column_name)
WHERE length(content) > max_length
