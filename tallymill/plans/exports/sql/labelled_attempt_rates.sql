-- uses: attempt_rates
SELECT main_genre, country, printf('%.1f%%%s(%d/%d)', completion_pct, chr(9), completed, total) AS rate
FROM attempt_rates
