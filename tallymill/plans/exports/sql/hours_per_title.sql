-- uses: seconds_per_title
SELECT title_id, seconds / 3600 AS watch_hours FROM seconds_per_title
