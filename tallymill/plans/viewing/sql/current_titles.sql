-- The latest row of each title, with its text cleaned; `raw_name` is the name as delivered.
SELECT title_id, record_no, title_name AS raw_name, secondary_genres, runtime_minutes, added_date,
       count(*) OVER (PARTITION BY title_id) AS versions,
       nullif(regexp_replace(COLUMNS(['title_name', 'content_type', 'main_genre', 'is_original']),
                             '(?i)^[\x00-\x20]*null[\x00-\x20]*$|^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM titles
WHERE title_id IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY title_id)
