-- uses: title_hours
SELECT row_number() OVER ranking AS rank, title_id, watch_hours,
       sum(watch_hours) OVER ranking / sum(watch_hours) OVER () * 100 AS cumulative_pct
FROM title_hours
WHERE watch_hours > 0
WINDOW ranking AS (ORDER BY watch_hours DESC, title_id)
