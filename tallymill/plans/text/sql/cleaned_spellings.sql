-- uses: word_count_raw
SELECT raw.word AS token, lower(regexp_replace(raw.word, '[^a-zA-Z]', '', 'g')) AS word, count
FROM word_count_raw AS raw
