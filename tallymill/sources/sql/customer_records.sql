-- uses: order_lines
-- The customer records that have an integer key.
SELECT record_no, TRY_CAST(f[1] AS BIGINT) AS customer_key, f[2] AS customer_name, f[7] AS market_segment
FROM order_lines
WHERE kind = 'customers' AND class = 'record' AND regexp_full_match(f[1], '[+-]?\d+') AND customer_key IS NOT NULL
