-- uses: long_words
SELECT word, count(*) AS count FROM long_words GROUP BY word HAVING count(*) >= 10
