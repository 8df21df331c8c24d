-- uses: long_words
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INTEGER AS rank,
       word,
       count(*) AS count,
       count(*) OVER (PARTITION BY word) AS files_with_word
FROM long_words
GROUP BY file_name, word
QUALIFY rank <= 10
