-- uses: viewing_facts, current_members
WITH cohorts AS (
    SELECT member_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_members
)
SELECT cohort_month, date_diff('month', cohort_month, start_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT member_id) AS active_members, active_members / cohort_size * 100 AS retention_pct
FROM viewing_facts JOIN cohorts USING (member_id)
WHERE start_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
