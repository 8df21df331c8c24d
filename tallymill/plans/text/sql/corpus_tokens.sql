SELECT file_name, word
FROM corpus_lines, unnest(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+')) AS pieces(word)
WHERE word <> ''
