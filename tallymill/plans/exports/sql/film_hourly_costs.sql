-- uses: film_costs, hours_per_title
SELECT title_id, if(watch_hours > 0, production_cost / watch_hours, 1.7976931348623157e308) AS cost_per_hour
FROM film_costs LEFT JOIN hours_per_title USING (title_id)
