-- uses: customer_records
-- The latest record of each customer.
SELECT * FROM customer_records QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_key)
