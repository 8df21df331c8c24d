-- uses: rated_films, short_amounts
SELECT title_id,
       (SELECT short FROM short_amounts WHERE amount = production_cost) AS cost,
       (SELECT short FROM short_amounts WHERE amount = cost_per_hour) || '/h' AS hourly_cost
FROM rated_films
