-- uses: corpus_words
SELECT file_name, word FROM corpus_words WHERE length(word) >= 5
