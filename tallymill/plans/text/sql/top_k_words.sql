-- uses: words_by_frequency
SELECT position::INTEGER AS rank, word, count FROM words_by_frequency WHERE position <= 10
