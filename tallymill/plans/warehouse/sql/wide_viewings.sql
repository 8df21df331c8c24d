-- uses: viewing_facts, current_titles, current_members
SELECT viewing_id, title_id, member_id, start_date, title_name, main_genre, m.country AS home_country, plan,
       nullif(regexp_replace(l.country, '(?i)^[\x00-\x20]*null[\x00-\x20]*$|^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
           AS viewing_country,
       seconds AS watch_seconds, done AS completed, viewing_cost
FROM viewing_facts
JOIN current_titles USING (title_id)
JOIN current_members AS m USING (member_id)
LEFT JOIN locations AS l USING (location_id)
