-- uses: costed_films
SELECT main_genre, CASE is_original WHEN '1' THEN 'original' WHEN '0' THEN 'licensed' ELSE 'unknown' END AS origin,
       count(*) AS films, sum(production_cost) AS total_cost, sum(f.watch_hours) AS watch_hours,
       if(sum(f.watch_hours) > 0, sum(production_cost) / sum(f.watch_hours), NULL) AS cost_per_hour
FROM costed_films AS f
GROUP BY main_genre, origin
