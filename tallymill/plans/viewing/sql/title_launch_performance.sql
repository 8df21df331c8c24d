-- uses: viewing_facts, current_titles
SELECT title_id, added_date,
       coalesce(sum(seconds) FILTER (age BETWEEN 0 AND 6), 0) / 3600 AS hours_7d,
       coalesce(sum(seconds) FILTER (age BETWEEN 0 AND 27), 0) / 3600 AS hours_28d,
       count(DISTINCT member_id) FILTER (age BETWEEN 0 AND 27) AS viewers_28d,
       count(*) FILTER (age < 0) AS early_viewings
FROM (SELECT *, start_date - added_date AS age FROM viewing_facts JOIN current_titles USING (title_id))
GROUP BY title_id, added_date
HAVING bool_or(age BETWEEN 0 AND 27)
