-- uses: order_lines
-- The order records that have an integer customer key, typed.
WITH parsed AS (
    SELECT record_no, f, [if(regexp_full_match(x, '[+-]?\d+'), TRY_CAST(x AS BIGINT), NULL) FOR x IN f] AS integers
    FROM order_lines
    WHERE kind = 'orders' AND class = 'record'
)
SELECT record_no, integers[1] AS order_key, integers[2] AS customer_key, f[3] AS status,
       if(regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
          TRY_CAST(f[4] AS DECIMAL(18, 4)), NULL) AS price,
       if(regexp_full_match(f[5], '\d{4}-\d\d-\d\d') AND f[5] >= '0001', TRY_CAST(f[5] AS DATE), NULL) AS order_date,
       f[6] AS priority, f[7] AS clerk, TRY_CAST(integers[8] AS INTEGER) AS ship_priority, f[9] AS order_comment
FROM parsed
WHERE integers[2] IS NOT NULL
