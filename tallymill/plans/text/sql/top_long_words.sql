-- uses: long_words
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INTEGER AS rank, word, count(*) AS count
FROM long_words
GROUP BY word
QUALIFY rank <= 10
