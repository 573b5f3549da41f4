-- The raw rows with their six labels stripped and title-cased.
SELECT * EXCLUDE (branch, city, customer_type, gender, product_line, payment),
       array_to_string(list_transform(
           regexp_extract_all(
               regexp_replace(
                   COLUMNS(['branch', 'city', 'customer_type', 'gender', 'product_line', 'payment']),
                   '\A[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+\z', '', 'g'),
               '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
           lambda piece: upper(piece[1]) || lower(piece[2:])), '')
FROM raw_sales_data
