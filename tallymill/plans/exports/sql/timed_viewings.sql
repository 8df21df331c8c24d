-- uses: viewing_records
SELECT file_name, title_id, watch_seconds::DOUBLE AS watch_seconds
FROM viewing_records
WHERE title_id IS NOT NULL AND watch_seconds <> 0
