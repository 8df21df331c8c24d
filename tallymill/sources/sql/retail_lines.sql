-- Every retail line with its class, and its unquoted, trimmed fields `f`.
WITH split AS (
    SELECT *,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS well_quoted,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM retail_csv_lines
)
SELECT record_no, file_name, line,
       CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN starts_with(line, 'Row ID') THEN 'header'
            WHEN well_quoted AND len(raw) = 21 THEN 'record'
            ELSE 'malformed' END AS class,
       [regexp_replace(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x),
                       '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN raw] AS f
FROM split
