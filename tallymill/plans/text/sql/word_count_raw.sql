-- uses: corpus_tokens
SELECT word, count(*) AS count FROM corpus_tokens GROUP BY word
