-- uses: viewing_facts
WITH zones AS (
    SELECT location_id, region, regexp_extract(utc_offset, '[+-]\d\d:\d\d') AS shift
    FROM locations
    WHERE regexp_full_match(utc_offset, '[\x00-\x20]*[+-]\d\d:\d\d[\x00-\x20]*')
),
located AS (
    SELECT *, if(shift[1] = '-', -1, 1) * (shift[2:3]::INTEGER * 60 + shift[5:6]::INTEGER) AS shift_minutes
    FROM viewing_facts JOIN zones USING (location_id)
    WHERE start_hour_id BETWEEN 0 AND 23
)
SELECT region, hour(TIMESTAMP '2000-01-01' + to_minutes(start_hour_id * 60 + shift_minutes))::INTEGER AS local_hour,
       count(*) AS viewings, coalesce(sum(seconds), 0) / 3600 AS watch_hours,
       coalesce(sum(viewing_cost), 0)::DOUBLE AS total_cost
FROM located
GROUP BY region, local_hour
