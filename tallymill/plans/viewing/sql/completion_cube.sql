-- uses: viewing_facts, current_titles, current_members
SELECT main_genre, country, plan, count(*) FILTER (done) AS completed, count(*) AS total,
       count(DISTINCT member_id) AS viewers, completed / total * 100 AS completion_pct
FROM viewing_facts JOIN current_titles USING (title_id) JOIN current_members USING (member_id)
WHERE main_genre IS NOT NULL AND country IS NOT NULL AND plan IS NOT NULL
GROUP BY CUBE (main_genre, country, plan)
HAVING count(*) > 0
