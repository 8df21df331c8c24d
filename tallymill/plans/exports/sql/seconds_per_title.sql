-- uses: viewing_records
-- The exact total of the readable durations of each title id.
SELECT title_id, sum(watch_seconds)::DOUBLE AS seconds
FROM viewing_records
WHERE title_id IS NOT NULL AND watch_seconds IS NOT NULL
GROUP BY title_id
