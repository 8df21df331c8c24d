-- uses: attempt_rates
SELECT row_number() OVER (ORDER BY completion_pct DESC, main_genre, country)::INTEGER AS position, * FROM attempt_rates
