-- uses: corpus_tokens
-- DuckDB lower-cases letter by letter, so the final sigma and the dotted capital I are spelled out.
WITH letters AS (SELECT regexp_replace(word, '\PL', '', 'g') AS token FROM corpus_tokens),
words AS (
    SELECT lower(replace(regexp_replace(token, '([\p{Lu}\p{Ll}\p{Lt}])Σ$', '\1ς'), 'İ', 'i' || chr(775))) AS word
    FROM letters
)
SELECT word, count(*) AS count FROM words WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 10
