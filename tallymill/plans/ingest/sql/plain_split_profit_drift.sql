-- uses: sale_records
WITH plain AS (
    SELECT [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN string_split(line, ',')] AS f
    FROM retail_csv_lines
    WHERE NOT starts_with(line, 'Row ID')
),
readings(customer_name, quoted, plain) AS (
    SELECT customer_name, profit, NULL FROM sale_records
    UNION ALL
    SELECT f[7], NULL, TRY_CAST(f[21] AS DECIMAL(18, 4))
    FROM plain
    WHERE regexp_full_match(f[21], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT customer_name, count(quoted) AS quoted_rows, count(plain) AS plain_rows,
       coalesce(sum(quoted), 0)::DOUBLE AS quoted_profit, coalesce(sum(plain), 0)::DOUBLE AS plain_profit
FROM readings
GROUP BY customer_name
HAVING quoted_rows <> plain_rows OR quoted_profit <> plain_profit
