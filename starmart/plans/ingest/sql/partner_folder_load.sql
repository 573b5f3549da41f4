-- Each record is put on one line and in the usual formats, loaded by the usual rules, and given its line breaks back.
WITH uploads AS (
    SELECT file_path, regexp_replace(arg_max(file_text, file_id), '^\x{FEFF}', '') AS text
    FROM partner_files GROUP BY file_path
), fields AS (
    SELECT file_path, unnest(found) AS field, generate_subscripts(found, 1) AS place
    FROM (SELECT file_path, regexp_extract_all(text, '("[^"]*")+|[^,\r\n]+|[,\r\n]') AS found FROM uploads)
), csv_files AS (
    SELECT file_path, string_agg(coalesce(
               CASE WHEN regexp_full_match(trim(field, '"'), '\d{4}/\d+/\d+|\d+-\pL{3}-\d{4}|\pL+ \d+, \d{4}')
                    THEN strftime(try_strptime(trim(field, '"'), ['%Y/%m/%d', '%d-%b-%Y', '%B %d, %Y']), '%Y-%m-%d')
                    WHEN regexp_full_match(trim(field, '"'), '(0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AaPp][Mm]')
                    THEN strftime(try_strptime(trim(field, '"'), ['%I:%M %p', '%I:%M:%S %p']), '%H:%M:%S') END,
               CASE WHEN field LIKE '"%' THEN translate(field, chr(10) || chr(13), chr(1) || chr(2)) END,
               field), '' ORDER BY place) AS file_text
    FROM fields GROUP BY file_path
)
SELECT * REPLACE (
    translate(invoice_id, chr(1) || chr(2), chr(10) || chr(13)) AS invoice_id,
    translate(branch, chr(1) || chr(2), chr(10) || chr(13)) AS branch,
    translate(city, chr(1) || chr(2), chr(10) || chr(13)) AS city,
    translate(customer_type, chr(1) || chr(2), chr(10) || chr(13)) AS customer_type,
    translate(gender, chr(1) || chr(2), chr(10) || chr(13)) AS gender,
    translate(product_line, chr(1) || chr(2), chr(10) || chr(13)) AS product_line,
    translate(payment, chr(1) || chr(2), chr(10) || chr(13)) AS payment)
FROM $source_to_raw
