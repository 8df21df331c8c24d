-- uses: corpus_words
SELECT word, count(*) AS count FROM corpus_words GROUP BY word
