-- uses: sale_records
SELECT customer_id,
       count(DISTINCT product_id) FILTER (quantity IS NOT NULL) AS distinct_products,
       coalesce(sum(quantity), 0)::DOUBLE AS total_quantity
FROM sale_records
GROUP BY customer_id
