SELECT file_path,
       CASE WHEN count(fault) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       count(record_no) AS records,
       count(fault) AS bad_records,
       min(record_no) FILTER (fault IS NOT NULL) AS first_bad_record
FROM csv_files LEFT JOIN $csv_records USING (file_path)
WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv'
GROUP BY file_path
UNION ALL
SELECT file_path, 'ignored', NULL, NULL, NULL FROM csv_files WHERE file_path LIKE '%/%' OR file_path NOT LIKE '%.csv'
