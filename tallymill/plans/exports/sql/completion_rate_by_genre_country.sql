-- uses: counted_viewings, export_genres, export_countries
WITH rates AS (
    SELECT main_genre, country, count(*) FILTER (is_complete = '1') AS completed, count(*) AS total,
           completed / total * 100 AS completion_pct
    FROM counted_viewings JOIN export_genres USING (title_id) JOIN export_countries USING (member_id)
    GROUP BY main_genre, country
)
SELECT row_number() OVER (ORDER BY completion_pct DESC, main_genre, country)::INTEGER AS position, * FROM rates
