-- uses: customer_records, order_records
SELECT row_number() OVER (ORDER BY customer_key::VARCHAR, tag, record_no) AS position, *
FROM (
    SELECT 'C' AS tag, customer_key, customer_name AS payload, record_no FROM customer_records
    UNION ALL SELECT 'O', customer_key, order_comment, record_no FROM order_records
)
