-- uses: word_count
SELECT word || chr(9) || count AS line FROM word_count
