-- uses: title_hours
SELECT row_number() OVER (ORDER BY watch_hours DESC, title_id)::INTEGER AS rank, title_id, raw_name AS title_name,
       watch_hours
FROM title_hours
WHERE watch_hours > 0
QUALIFY rank <= 100
