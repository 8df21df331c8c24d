-- uses: title_records
SELECT record_no, title_id, title_name, runtime_minutes FROM title_records WHERE lower(content_type) = 'film'
