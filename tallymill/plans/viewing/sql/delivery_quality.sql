-- uses: viewing_facts
WITH versions AS (
    SELECT viewing_id, loaded_at, start, coalesce(seconds, 0) AS duration, count(*) AS n FROM viewing_facts GROUP BY ALL
)
SELECT date_trunc('month', loaded_at)::DATE AS month, sum(n)::BIGINT AS rows_delivered, sum(n - 1)::BIGINT AS copies,
       count(change) AS corrections, coalesce(sum(change), 0) / 3600 AS hours_corrected,
       count(*) FILTER (loaded_at > start + INTERVAL 48 HOUR) AS late_versions,
       count(*) FILTER (start IS NULL) AS versions_without_start
FROM (SELECT *, duration - lag(duration) OVER (PARTITION BY viewing_id ORDER BY loaded_at) AS change FROM versions)
GROUP BY month
