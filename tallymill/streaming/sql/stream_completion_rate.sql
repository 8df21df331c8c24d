-- uses: viewing_facts, current_titles, current_members
WITH pairs AS (
    SELECT title_id, member_id, first(done ORDER BY viewing_id, loaded_at) AS done FROM viewing_facts GROUP BY ALL
)
SELECT main_genre, country, count(*) FILTER (done) AS completed, count(*) AS total,
       completed / total * 100 AS completion_pct
FROM pairs JOIN current_titles USING (title_id) JOIN current_members USING (member_id)
WHERE main_genre IS NOT NULL AND country IS NOT NULL
GROUP BY main_genre, country
