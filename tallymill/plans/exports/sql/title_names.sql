-- uses: title_records
SELECT title_id, arg_max(title_name, record_no) AS title_name FROM title_records GROUP BY title_id
