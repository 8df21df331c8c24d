-- uses: profit_by_customer_id
SELECT row_number() OVER (ORDER BY total_profit, customer_id)::INTEGER AS rank, *
FROM profit_by_customer_id
QUALIFY rank <= 100
