-- uses: order_records
SELECT record_no, order_key AS o_orderkey, customer_key AS o_custkey, nullif(status, '') AS o_orderstatus,
       TRY_CAST(round(price, 2) AS DECIMAL(12, 2)) AS o_totalprice, order_date AS o_orderdate,
       nullif(priority, '') AS o_orderpriority, nullif(clerk, '') AS o_clerk, ship_priority AS o_shippriority,
       nullif(order_comment, '') AS o_comment
FROM order_records
WHERE order_key IS NOT NULL
