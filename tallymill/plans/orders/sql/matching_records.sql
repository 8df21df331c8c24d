-- uses: customer_records, order_records
SELECT customer_key, o.record_no AS order_record_no, c.record_no AS customer_record_no
FROM customer_records AS c JOIN order_records AS o USING (customer_key)
