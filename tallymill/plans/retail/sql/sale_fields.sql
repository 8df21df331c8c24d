-- uses: retail_lines
SELECT f[1] AS row_id, f[2] AS order_id, f[3] AS order_date, f[4] AS ship_date, f[5] AS ship_mode,
       f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment, f[9] AS country, f[10] AS city,
       f[11] AS state, f[12] AS postal_code, f[13] AS region, f[14] AS product_id, f[15] AS category,
       f[16] AS sub_category, f[17] AS product_name, f[18] AS sales, f[19] AS quantity, f[20] AS discount,
       f[21] AS profit
FROM retail_lines
WHERE class = 'record'
