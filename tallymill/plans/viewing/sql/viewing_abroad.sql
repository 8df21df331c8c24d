-- uses: viewing_facts, current_members
SELECT m.country AS home_country, regexp_replace(l.country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS viewing_country,
       count(DISTINCT member_id) AS members, count(*) AS viewings, coalesce(sum(seconds), 0) / 3600 AS watch_hours
FROM viewing_facts JOIN current_members AS m USING (member_id) JOIN locations AS l USING (location_id)
WHERE upper(viewing_country) NOT IN ('', 'NULL') AND viewing_country <> home_country
GROUP BY home_country, viewing_country
