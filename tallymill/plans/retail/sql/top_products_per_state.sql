-- uses: trimmed_order_rows
SELECT state, category,
       row_number() OVER (PARTITION BY state, category ORDER BY sum(sales) DESC, product_id)::INTEGER AS rank,
       product_id,
       sum(sales)::DOUBLE AS total_sales,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM trimmed_order_rows
WHERE state IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
GROUP BY state, category, product_id
QUALIFY rank <= 3
