-- uses: viewing_facts
SELECT title_id, member_id, min(viewing_id) AS first_viewing_id,
       first(done ORDER BY viewing_id, loaded_at) AS first_completed, bool_or(done) AS ever_completed,
       count(DISTINCT viewing_id) AS attempts
FROM viewing_facts
WHERE title_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY title_id, member_id
