-- Every customer or order line with its kind of file, its class and its trimmed fields `f`.
WITH split AS (
    SELECT *,
           regexp_extract(file_name, '^(customers|orders)') AS kind,
           CASE kind WHEN 'customers' THEN 8 WHEN 'orders' THEN 9 END AS width,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN string_split(line, '|')] AS f
    FROM order_tbl_lines
)
SELECT record_no, file_name, line, kind, f,
       CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN starts_with(line, 'Customer ID') OR starts_with(line, 'Order ID') THEN 'header'
            WHEN len(f) = width OR (len(f) = width + 1 AND f[-1] = '') THEN 'record'
            ELSE 'malformed' END AS class
FROM split
