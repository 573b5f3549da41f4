-- Every record of every invoice file, typed, with its fault if it has one.
WITH files AS (
    SELECT file_path,
           list_filter(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
               lambda line: line <> '') AS lines
    FROM csv_files
    WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv'
), lines AS (
    SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no FROM files
), split AS (
    SELECT *,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               .list_transform(lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)
               .list_transform(lambda x: CASE
                   WHEN x NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '<NA>', '#N/A') THEN x END) AS f
    FROM lines
    WHERE record_no > 0
), shaped AS (
    SELECT *,
           list_transform(f, lambda x: CASE
               WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN TRY_CAST(trim(x) AS DECIMAL(28, 10)) END) AS n
    FROM split
), typed AS (
    SELECT file_path, record_no, line, f,
           f[1] AS invoice_id, f[2] AS branch, f[3] AS city, f[4] AS customer_type,
           f[5] AS gender, f[6] AS product_line,
           n[7] AS unit_price, TRY_CAST(n[8] AS INTEGER) AS quantity, n[9] AS tax_5_percent, n[10] AS sales_amount,
           CASE WHEN regexp_full_match(f[11], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
                THEN try_strptime(f[11], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS sale_date,
           CASE WHEN regexp_full_match(f[12], '(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
                THEN strftime(try_strptime(f[12], '%I:%M:%S %p'), '%H:%M:%S')
                WHEN regexp_full_match(f[12], '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?')
                THEN TRY_CAST(split_part(f[12], '.', 1) AS TIME)::VARCHAR || regexp_extract(f[12], '\.\d*[1-9]')
                WHEN regexp_full_match(f[12], '24:00(:00(\.0+)?)?') THEN '24:00:00'
           END AS sale_time,
           f[13] AS payment, n[14] AS cogs, n[15] AS gross_margin_percentage, n[16] AS gross_income, n[17] AS rating
    FROM shaped
), judged AS (
    SELECT *, list_filter([
               CASE WHEN f[7] IS NOT NULL AND unit_price IS NULL THEN 'unit_price' END,
               CASE WHEN f[8] IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
               CASE WHEN f[9] IS NOT NULL AND tax_5_percent IS NULL THEN 'tax_5_percent' END,
               CASE WHEN f[10] IS NOT NULL AND sales_amount IS NULL THEN 'sales_amount' END,
               CASE WHEN f[11] IS NOT NULL AND sale_date IS NULL THEN 'sale_date' END,
               CASE WHEN f[12] IS NOT NULL AND sale_time IS NULL THEN 'sale_time' END,
               CASE WHEN f[14] IS NOT NULL AND cogs IS NULL THEN 'cogs' END,
               CASE WHEN f[15] IS NOT NULL AND gross_margin_percentage IS NULL THEN 'gross_margin_percentage' END,
               CASE WHEN f[16] IS NOT NULL AND gross_income IS NULL THEN 'gross_income' END,
               CASE WHEN f[17] IS NOT NULL AND rating IS NULL THEN 'rating' END
           ], lambda name: name IS NOT NULL) AS failed
    FROM typed
)
SELECT * EXCLUDE (f, failed),
       len(failed)::INTEGER AS coerced_fields,
       CASE WHEN len(f) > 17 THEN 'too_many_fields' WHEN length(invoice_id) > 15 THEN 'invoice_id'
           ELSE failed[1] END AS fault
FROM judged
