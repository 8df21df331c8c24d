-- uses: all_titles_by_hours
SELECT * REPLACE (rank::INTEGER AS rank) FROM all_titles_by_hours WHERE rank <= 100
