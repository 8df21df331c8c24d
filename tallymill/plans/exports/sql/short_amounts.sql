-- uses: rated_films, cost_summary
-- Every dollar amount of the cost report beside its short form.
WITH amounts(amount) AS (
    SELECT unnest([production_cost, cost_per_hour]) FROM rated_films
    UNION SELECT unnest([avg_cost_per_hour, total_cost]) FROM cost_summary
)
SELECT amount,
       '$' || CASE WHEN amount >= 1e9 THEN (amount / 1e9)::VARCHAR::DECIMAL(38, 2) || 'B'
                   WHEN amount >= 1e6 THEN (amount / 1e6)::VARCHAR::DECIMAL(38, 1) || 'M'
                   WHEN amount >= 1e3 THEN (amount / 1e3)::VARCHAR::DECIMAL(38, 0) || 'K'
                   ELSE amount::VARCHAR::DECIMAL(38, 0) || '' END AS short
FROM amounts
