-- uses: sale_records
SELECT order_date, category, count(*) AS records, sum(sales)::DOUBLE AS total_sales
FROM sale_records
WHERE sales IS NOT NULL
GROUP BY order_date, category
