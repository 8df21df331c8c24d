-- uses: title_records
SELECT record_no, title_id, main_genre FROM title_records WHERE upper(main_genre) NOT IN ('', 'NULL')
