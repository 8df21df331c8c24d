-- uses: export_lines
SELECT f[1] AS viewing_id, f[2] AS member_id, f[3] AS title_id, f[4] AS device_id, f[5] AS location_id,
       f[6] AS start_date_id, f[7] AS start_hour_id, f[8] AS watch_seconds, f[9] AS is_complete,
       f[10] AS viewing_cost
FROM export_lines
WHERE kind = 'viewings' AND class = 'record'
