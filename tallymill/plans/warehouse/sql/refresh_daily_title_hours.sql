-- uses: latest_viewings
SELECT start_date, title_id, count(*) AS viewings, count(*) FILTER (done) AS completed,
       coalesce(sum(seconds), 0) / 3600 AS watch_hours
FROM latest_viewings
WHERE start_date IS NOT NULL AND title_id IS NOT NULL
GROUP BY start_date, title_id
