-- uses: viewing_records, export_genres, export_countries
SELECT member_id, title_id, viewing_id, is_complete, main_genre, country
FROM viewing_records JOIN export_genres USING (title_id) JOIN export_countries USING (member_id)
