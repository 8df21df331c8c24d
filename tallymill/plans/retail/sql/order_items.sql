-- uses: sale_fields
SELECT order_id, product_id, quantity FROM sale_fields
