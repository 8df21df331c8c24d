WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY record_no) AS number FROM corpus_lines
)
SELECT lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word, file_name, count(*) AS count,
       array_to_string(list_sort(list(DISTINCT number)), ',') AS line_numbers
FROM numbered, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS tokens(token)
WHERE length(word) >= 5
GROUP BY word, file_name
