-- uses: order_lines
SELECT f[1] AS o_orderkey, f[2] AS o_custkey, f[3] AS o_orderstatus, f[4] AS o_totalprice, f[5] AS o_orderdate,
       f[6] AS o_orderpriority, f[7] AS o_clerk, f[8] AS o_shippriority, f[9] AS o_comment
FROM order_lines
WHERE kind = 'orders' AND class = 'record'
