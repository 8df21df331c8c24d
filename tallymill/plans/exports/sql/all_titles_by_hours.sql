-- uses: named_title_seconds
SELECT row_number() OVER (ORDER BY seconds DESC, title_id) AS rank, title_id, title_name, seconds / 3600 AS watch_hours
FROM named_title_seconds
WHERE seconds > 0
