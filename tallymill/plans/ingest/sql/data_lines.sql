-- uses: all_lines
SELECT source, record_no, file_name, line FROM all_lines WHERE class IN ('record', 'malformed')
