-- uses: viewing_facts
WITH visits AS (
    SELECT DISTINCT member_id, start_date FROM viewing_facts WHERE member_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT day,
       count(DISTINCT member_id) FILTER (start_date = day) AS active_1d,
       count(DISTINCT member_id) FILTER (start_date > day - 7) AS active_7d,
       count(DISTINCT member_id) AS active_28d
FROM (SELECT DISTINCT start_date AS day FROM visits) JOIN visits ON start_date BETWEEN day - 27 AND day
GROUP BY day
