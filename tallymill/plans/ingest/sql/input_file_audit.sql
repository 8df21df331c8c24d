-- uses: all_lines
SELECT source, file_name, count(*) AS total_lines,
       count(*) FILTER (class = 'blank') AS blank_lines,
       count(*) FILTER (class = 'header') AS header_lines,
       count(*) FILTER (class = 'record') AS records,
       count(*) FILTER (class = 'malformed') AS malformed_lines,
       count(*) FILTER (class = 'record' AND copy > 1) AS repeated_records
FROM (SELECT *, row_number() OVER (PARTITION BY source, class, line ORDER BY record_no) AS copy FROM all_lines)
GROUP BY source, file_name
