-- uses: cost_per_viewing_hour
SELECT count(*) AS films, avg(cost_per_hour) AS avg_cost_per_hour,
       coalesce(sum(production_cost), 0) AS total_cost, coalesce(sum(watch_hours), 0) AS total_hours,
       arg_min(title_name, rank) AS best_title, arg_min(cost_per_hour, rank) AS best_cost_per_hour,
       arg_max(title_name, rank) AS worst_title, arg_max(cost_per_hour, rank) AS worst_cost_per_hour
FROM cost_per_viewing_hour
