-- uses: word_count_raw
SELECT row_number() OVER (ORDER BY word) AS position, word, count FROM word_count_raw
