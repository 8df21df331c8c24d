-- uses: word_count_raw
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count FROM word_count_raw
