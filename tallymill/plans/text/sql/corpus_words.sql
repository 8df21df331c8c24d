-- uses: corpus_tokens
-- Every token that still has a letter after cleaning, cleaned.
SELECT file_name, lower(regexp_replace(word, '[^a-zA-Z]', '', 'g')) AS word
FROM corpus_tokens
WHERE regexp_matches(word, '[a-zA-Z]')
