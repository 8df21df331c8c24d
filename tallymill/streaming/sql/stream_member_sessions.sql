-- uses: viewing_facts
WITH gaps AS (
    SELECT *, start > lag(start) OVER (PARTITION BY member_id ORDER BY start) + INTERVAL 2 HOUR AS opens
    FROM viewing_facts
    WHERE member_id IS NOT NULL AND start IS NOT NULL
)
SELECT member_id, min(start) AS first_start, max(start) AS last_start, count(*) AS viewings,
       coalesce(sum(seconds), 0) / 3600 AS watch_hours
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY member_id ORDER BY start) AS sitting FROM gaps)
GROUP BY member_id, sitting
