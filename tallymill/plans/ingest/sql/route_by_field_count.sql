-- uses: data_lines
WITH split AS (
    SELECT *, if(source = 'order_tbl_lines', '|', ',') AS mark, rtrim(line, mark) AS content,
           if(content = '', [], string_split(content, mark)) AS f
    FROM data_lines
    WHERE source <> 'retail_csv_lines'
)
SELECT source, record_no,
       (len(f) - if(mark = '|' AND regexp_full_match(f[-1], '[\x00-\x20]*'), 1, 0))::INTEGER AS field_count,
       CASE mark || field_count WHEN '|8' THEN 'customers' WHEN '|9' THEN 'orders'
                                WHEN ',10' THEN 'viewings' WHEN ',11' THEN 'titles'
                                ELSE 'ignored' END AS routed_to,
       routed_to <> 'ignored' AND NOT starts_with(file_name, routed_to) AS misrouted
FROM split
