-- uses: costed_films
SELECT row_number() OVER (ORDER BY cost_per_hour, title_id) AS rank, *,
       1 + len([bound FOR bound IN [10000, 50000, 100000, 500000] IF cost_per_hour < bound])::INTEGER AS stars
FROM (
    SELECT title_id, watch_hours, production_cost,
           if(watch_hours > 0, production_cost / watch_hours, 1.7976931348623157e308) AS cost_per_hour
    FROM costed_films
)
