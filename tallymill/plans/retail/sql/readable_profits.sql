-- uses: sale_records
SELECT order_id, customer_name, profit::DOUBLE AS profit FROM sale_records WHERE profit IS NOT NULL
