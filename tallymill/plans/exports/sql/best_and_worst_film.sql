-- uses: cost_summary
SELECT best_title, best_cost_per_hour, worst_title, worst_cost_per_hour FROM cost_summary
