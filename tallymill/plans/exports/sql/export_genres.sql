-- uses: genre_records
-- Each title's latest usable genre.
SELECT title_id, arg_max(main_genre, record_no) AS main_genre FROM genre_records GROUP BY title_id
