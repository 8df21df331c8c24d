-- uses: counted_viewings, export_genres, export_countries
SELECT (SELECT count(*) FROM export_genres) AS titles_with_genre,
       (SELECT count(*) FROM export_countries) AS members_with_country,
       (SELECT count(*) FROM counted_viewings) AS viewing_pairs,
       count(*) AS matched_pairs,
       count(DISTINCT (main_genre, country)) AS n_groups
FROM counted_viewings JOIN export_genres USING (title_id) JOIN export_countries USING (member_id)
