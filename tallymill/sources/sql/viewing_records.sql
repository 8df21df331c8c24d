-- uses: export_records
-- The viewing records of the export, typed.
SELECT record_no, file_name, integers[1] AS viewing_id, integers[2] AS member_id, integers[3] AS title_id,
       integers[4] AS device_id, integers[5] AS location_id,
       if(regexp_full_match(f[6], '\d{8}') AND f[6] >= '0001', try_strptime(f[6], '%Y%m%d')::DATE, NULL) AS start_date,
       if(integers[7] BETWEEN 0 AND 23, integers[7], NULL)::INTEGER AS start_hour_id,
       numbers[8] AS watch_seconds, f[9] AS is_complete, numbers[10] AS viewing_cost
FROM export_records
WHERE kind = 'viewings'
