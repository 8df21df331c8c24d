-- uses: member_rows
SELECT date_trunc('month', loaded_at)::DATE AS month, from_plan, plan AS to_plan, count(*) AS changes
FROM (
    SELECT *, lag(plan IGNORE NULLS) OVER (PARTITION BY member_id ORDER BY record_no) AS from_plan FROM member_rows
)
WHERE from_plan <> plan
GROUP BY ALL
