-- uses: sale_records
SELECT order_date, category, sum(sales)::DOUBLE AS total_sales FROM sale_records WHERE sales IS NOT NULL GROUP BY ALL
