-- uses: sale_records
SELECT record_no, row_id, nullif(order_id, '') AS order_id, order_date,
       nullif(COLUMNS(['ship_date', 'ship_mode', 'customer_id', 'customer_name', 'segment', 'country', 'city', 'state',
                       'postal_code', 'region', 'product_id', 'category', 'sub_category', 'product_name']), ''),
       sales, quantity::DOUBLE AS quantity, discount, profit
FROM sale_records
