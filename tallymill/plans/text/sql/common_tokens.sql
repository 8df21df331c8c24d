-- uses: word_count_raw
SELECT word, count FROM word_count_raw WHERE count >= 10
