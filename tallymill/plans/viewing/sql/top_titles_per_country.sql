-- uses: viewing_facts, current_titles
SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(seconds) DESC, title_id)::INTEGER AS rank,
       title_id, raw_name AS title_name, sum(seconds) / 3600 AS watch_hours,
       sum(seconds) / sum(sum(seconds)) OVER (PARTITION BY country) * 100 AS share_pct
FROM viewing_facts JOIN current_titles USING (title_id) JOIN locations USING (location_id)
WHERE country IS NOT NULL
GROUP BY country, title_id, raw_name
HAVING sum(seconds) > 0
QUALIFY rank <= 10
