-- Every export line with its kind of file, its class, and its fields as written (`raw`) and trimmed (`f`).
SELECT record_no, file_name, line,
       regexp_extract(file_name, '^(viewings|titles|members|locations)') AS kind,
       string_split(regexp_replace(line, ',+$', ''), ',') AS raw,
       [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN raw] AS f,
       CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            WHEN starts_with(line, 'id_') THEN 'header'
            WHEN kind <> '' AND len(raw) = if(kind = 'titles', 11, 10) THEN 'record'
            ELSE 'malformed' END AS class
FROM viewing_csv_lines
