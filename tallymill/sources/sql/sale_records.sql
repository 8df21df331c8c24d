-- uses: retail_lines
-- The retail records, typed. Empty text stays empty.
WITH parsed AS (
    SELECT record_no, f, string_split(f[3], '/') AS mdy,
           [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(x AS DECIMAL(18, 4)), NULL)
            FOR x IN f[18:21]] AS numbers
    FROM retail_lines
    WHERE class = 'record'
)
SELECT record_no,
       if(regexp_full_match(f[1], '[+-]?\d+'), TRY_CAST(f[1] AS BIGINT), NULL) AS row_id,
       f[2] AS order_id,
       if(regexp_full_match(f[3], '\d\d?/\d\d?/\d\d'),
          TRY_CAST('20' || mdy[3] || '-' || mdy[1] || '-' || mdy[2] AS DATE), NULL) AS order_date,
       f[4] AS ship_date, f[5] AS ship_mode, f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment,
       f[9] AS country, f[10] AS city, f[11] AS state, f[12] AS postal_code, f[13] AS region,
       f[14] AS product_id, f[15] AS category, f[16] AS sub_category, f[17] AS product_name,
       numbers[1] AS sales, numbers[2] AS quantity, numbers[3] AS discount, numbers[4] AS profit
FROM parsed
