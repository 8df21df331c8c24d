-- uses: seconds_per_title
SELECT title_id, seconds FROM seconds_per_title WHERE seconds > 0
