-- uses: film_costs, hours_per_title
-- Every film with positive hours and cost, with its cost per hour and rating.
SELECT title_id, title_name, watch_hours, production_cost, production_cost / watch_hours AS cost_per_hour,
       CASE WHEN cost_per_hour < 10000 THEN '★★★★★'
            WHEN cost_per_hour < 50000 THEN '★★★★☆'
            WHEN cost_per_hour < 100000 THEN '★★★☆☆'
            WHEN cost_per_hour < 500000 THEN '★★☆☆☆'
            ELSE '★☆☆☆☆' END AS roi_stars
FROM film_costs JOIN hours_per_title USING (title_id)
WHERE watch_hours > 0 AND production_cost > 0
