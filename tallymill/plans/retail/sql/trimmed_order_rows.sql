-- The typed order rows with their grouping text trimmed.
SELECT regexp_replace(COLUMNS(['order_id', 'customer_id', 'state', 'region', 'product_id', 'category', 'sub_category']),
                      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
       order_date, sales, discount, profit
FROM store_order_rows
