-- uses: viewing_records
SELECT record_no, viewing_id, member_id, title_id, device_id, location_id, start_date, start_hour_id,
       watch_seconds::DOUBLE AS watch_seconds, is_complete = '1' AS completed, viewing_cost
FROM viewing_records
WHERE title_id IS NOT NULL AND watch_seconds <> 0
