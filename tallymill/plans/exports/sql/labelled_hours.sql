-- uses: hours_per_title
-- Going through text rounds a double's shortest decimal form half up.
SELECT title_id,
       if(watch_hours < 0, '-', '') || abs(watch_hours)::VARCHAR::DECIMAL(38, 2) || ' heures' AS long_hours,
       if(watch_hours < 0, '-', '') || abs(watch_hours)::VARCHAR::DECIMAL(38, 1) || 'h' AS short_hours
FROM hours_per_title
