-- uses: viewing_facts
SELECT dimension, missing_id, count(*) AS viewings, coalesce(sum(seconds), 0) / 3600 AS watch_hours,
       min(loaded_at) AS first_loaded_at
FROM (
    SELECT 'titles' AS dimension, title_id AS missing_id, * FROM viewing_facts ANTI JOIN titles USING (title_id)
    UNION ALL SELECT 'members', member_id, * FROM viewing_facts ANTI JOIN members USING (member_id)
    UNION ALL SELECT 'locations', location_id, * FROM viewing_facts ANTI JOIN locations USING (location_id)
)
GROUP BY dimension, missing_id
