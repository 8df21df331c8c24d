-- uses: viewings_with_genre_country
SELECT main_genre, country, count(*) FILTER (is_complete = '1') AS completed, count(*) AS total,
       completed / total * 100 AS completion_pct
FROM viewings_with_genre_country
GROUP BY main_genre, country
