-- uses: current_titles
SELECT title_id, record_no, title_name, content_type, main_genre, runtime_minutes, added_date, versions
FROM current_titles
