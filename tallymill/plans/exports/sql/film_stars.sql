-- uses: rated_films
SELECT title_id, cost_per_hour, roi_stars FROM rated_films
