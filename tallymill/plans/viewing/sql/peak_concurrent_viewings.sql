-- uses: latest_viewings
WITH used AS (
    SELECT region, start_date AS day, start, seconds
    FROM latest_viewings LEFT JOIN locations USING (location_id)
    WHERE start IS NOT NULL AND seconds > 0
), hours AS (
    SELECT region, day, count(*) AS started, unnest(range(24)) AS hour FROM used GROUP BY region, day
), counted AS (
    SELECT hours.*, count(*) AS running
    FROM hours JOIN used
      ON used.region IS NOT DISTINCT FROM hours.region
     AND start <= hours.day + to_hours(hour)
     AND epoch(hours.day + to_hours(hour)) - epoch(start) < seconds
    GROUP BY ALL
)
SELECT region, day, started, running AS peak_viewings, hour::INTEGER AS peak_hour
FROM counted
QUALIFY row_number() OVER (PARTITION BY region, day ORDER BY running DESC, hour) = 1
