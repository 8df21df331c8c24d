-- uses: sale_records
SELECT coalesce(strftime(order_date, '%-m/%-d/%y'), '') || '|' || state AS key,
       regexp_replace(sum(sales)::VARCHAR, '0{1,3}$', '') AS value
FROM sale_records
WHERE sales IS NOT NULL
GROUP BY order_date, state
