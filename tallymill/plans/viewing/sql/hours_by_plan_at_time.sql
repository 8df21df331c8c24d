-- uses: viewing_facts, member_rows
SELECT date_trunc('month', start_date)::DATE AS month, plan, count(*) AS viewings,
       coalesce(sum(seconds), 0) / 3600 AS watch_hours, coalesce(sum(viewing_cost), 0)::DOUBLE AS total_cost
FROM (
    SELECT *, (SELECT plan FROM member_rows AS m WHERE m.member_id = v.member_id AND m.loaded_at <= v.start
               ORDER BY record_no DESC LIMIT 1) AS plan
    FROM viewing_facts AS v
    WHERE start IS NOT NULL
)
GROUP BY month, plan
