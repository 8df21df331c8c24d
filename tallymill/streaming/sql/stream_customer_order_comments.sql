-- uses: customer_records, order_records
SELECT c.record_no AS customer_record_no, o.record_no AS order_record_no, customer_name, order_comment
FROM customer_records AS c JOIN order_records AS o USING (customer_key)
