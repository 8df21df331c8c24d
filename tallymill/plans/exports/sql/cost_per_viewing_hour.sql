-- uses: rated_films
SELECT row_number() OVER (ORDER BY cost_per_hour, title_id)::INTEGER AS rank, * FROM rated_films QUALIFY rank <= 100
