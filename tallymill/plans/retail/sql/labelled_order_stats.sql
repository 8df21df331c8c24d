-- uses: order_stats
SELECT order_id AS key, 'Produits distincts: ' || distinct_products || ', Quantité totale: ' || total_quantity AS value
FROM order_stats
