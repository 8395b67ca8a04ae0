SELECT file_name, count(line_no) AS data_lines,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       min(line_no) FILTER (NOT well_formed) AS first_malformed_line,
       CASE WHEN malformed_lines > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN malformed_lines > 0 THEN 0 ELSE data_lines END AS loaded_rows
FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN csv_records USING (file_name)
GROUP BY file_name
