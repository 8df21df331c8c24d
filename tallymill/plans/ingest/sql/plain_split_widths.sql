SELECT record_no, file_name, len(string_split(rtrim(line, ','), ','))::INTEGER AS field_count
FROM retail_csv_lines
WHERE NOT starts_with(line, 'Row ID') AND field_count >= 21
