WITH trimmed AS (
    SELECT regexp_replace(COLUMNS(['ship_mode', 'region', 'ship_date']), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
           order_date
    FROM store_order_rows
),
waits AS (
    SELECT *, string_split(ship_date, '/') AS mdy,
           (TRY_CAST('20' || mdy[3] || '-' || mdy[1] || '-' || mdy[2] AS DATE) - order_date)::INTEGER AS wait
    FROM trimmed
    WHERE regexp_full_match(ship_date, '\d\d?/\d\d?/\d\d')
)
SELECT ship_mode, region, count(*) AS lines, avg(wait) AS mean_days, quantile_disc(wait, 0.5) AS median_days,
       quantile_disc(wait, 0.9) AS p90_days, max(wait) AS max_days
FROM waits
WHERE wait >= 0
GROUP BY ship_mode, region
