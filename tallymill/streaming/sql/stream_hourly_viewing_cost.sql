-- uses: viewing_facts
SELECT start_date, start_hour_id, count(*) FILTER (NOT late) AS viewings,
       coalesce(sum(viewing_cost) FILTER (NOT late), 0)::DOUBLE AS total_cost, count(*) FILTER (late) AS late_viewings
FROM (SELECT *, loaded_at > start + INTERVAL 48 HOUR AS late FROM viewing_facts WHERE start IS NOT NULL)
GROUP BY start_date, start_hour_id
