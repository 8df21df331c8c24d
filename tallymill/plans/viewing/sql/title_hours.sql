-- uses: current_titles, viewing_facts
-- Every catalogue title with its hours, 0 if it has none.
SELECT *, coalesce((SELECT sum(seconds) FROM viewing_facts WHERE title_id = t.title_id), 0) / 3600 AS watch_hours
FROM current_titles AS t
