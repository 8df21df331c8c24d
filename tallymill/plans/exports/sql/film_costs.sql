-- uses: film_records
SELECT title_id, title_name,
       CASE WHEN TRY_CAST(title_id AS INTEGER) IS NULL THEN 30e6
            WHEN title_id < 20 THEN coalesce(runtime_minutes * 0.5e6, 25e6)
            WHEN title_id < 50 THEN coalesce(runtime_minutes * 0.75e6, 50e6)
            WHEN title_id < 100 THEN coalesce(runtime_minutes * 1e6, 75e6)
            ELSE coalesce(runtime_minutes * 1e6, 100e6) END AS production_cost
FROM film_records
QUALIFY record_no = max(record_no) OVER (PARTITION BY title_id)
