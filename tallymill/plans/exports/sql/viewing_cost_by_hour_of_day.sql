-- uses: viewing_records
SELECT start_hour_id, count(*) AS viewings, sum(viewing_cost)::DOUBLE AS total_cost
FROM viewing_records
WHERE viewing_cost IS NOT NULL
GROUP BY start_hour_id
