-- uses: current_customers, order_records
SELECT customer_key, customer_name, count(o.record_no) AS orders, coalesce(sum(price), 0)::DOUBLE AS total_price,
       max(order_date) AS last_order_date
FROM current_customers LEFT JOIN order_records AS o USING (customer_key)
GROUP BY ALL
