-- uses: current_customers, order_records
WITH words AS (
    SELECT market_segment, lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) AS word
    FROM current_customers JOIN order_records USING (customer_key),
         unnest(regexp_split_to_array(order_comment, '[ \t\n\x0B\f\r]+')) AS pieces(token)
)
SELECT market_segment,
       row_number() OVER (PARTITION BY market_segment ORDER BY count(*) DESC, word)::INTEGER AS rank,
       word, count(*) AS count
FROM words
WHERE length(word) >= 5
GROUP BY market_segment, word
QUALIFY rank <= 20
