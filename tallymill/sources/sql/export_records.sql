-- uses: export_lines
-- The export records, with each field also read as an integer and as a number.
SELECT record_no, file_name, kind, f,
       [if(regexp_full_match(x, '[+-]?\d+'), TRY_CAST(x AS BIGINT), NULL) FOR x IN f] AS integers,
       [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(x AS DECIMAL(18, 4)), NULL)
        FOR x IN f] AS numbers
FROM export_lines
WHERE class = 'record'
