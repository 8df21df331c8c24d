-- uses: customer_records, order_records
SELECT customer_name, order_comment FROM customer_records JOIN order_records USING (customer_key)
