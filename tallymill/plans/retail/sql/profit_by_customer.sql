-- uses: sale_records
SELECT customer_name, sum(profit)::DOUBLE AS total_profit FROM sale_records WHERE profit IS NOT NULL GROUP BY ALL
