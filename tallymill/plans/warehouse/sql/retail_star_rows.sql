-- The retail star's facts with their dimensions' columns, but without the keys, whose values are free.
WITH tidy AS (
    SELECT row_id, order_date, sales, profit,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (row_id, order_date, sales, quantity, discount, profit)),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
    FROM store_order_rows
), customers AS (
    SELECT customer_id,
           arg_max(customer_name, (row_id, customer_name)) AS customer_name,
           arg_max(segment, (row_id, segment)) AS segment
    FROM tidy
    GROUP BY customer_id
), products AS (
    SELECT product_id,
           arg_max(product_name, (row_id, product_name)) AS product_name,
           arg_max(category, (row_id, category)) AS category,
           arg_max(sub_category, (row_id, sub_category)) AS sub_category
    FROM tidy
    GROUP BY product_id
)
SELECT row_id, order_id, order_date, customer_id, customers.* EXCLUDE customer_id,
       product_id, products.* EXCLUDE product_id, country, region, state, city, postal_code, sales, profit
FROM tidy LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
