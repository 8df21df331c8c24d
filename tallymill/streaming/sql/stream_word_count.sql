-- uses: word_count
SELECT * FROM word_count
