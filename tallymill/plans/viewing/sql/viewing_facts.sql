-- Every viewing row, with its finite `seconds`, its flag `done`, and its start where that is valid.
SELECT *,
       if(isfinite(watch_seconds), watch_seconds, NULL) AS seconds,
       coalesce(regexp_full_match(is_complete, '[\x00-\x20]*1[\x00-\x20]*'), false) AS done,
       if(regexp_full_match(start_date_id, '\d{8}') AND start_date_id >= '0001',
          try_strptime(start_date_id, '%Y%m%d')::DATE, NULL) AS start_date,
       if(start_hour_id BETWEEN 0 AND 23, start_date + to_hours(start_hour_id), NULL) AS start
FROM viewings
