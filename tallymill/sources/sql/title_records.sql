-- uses: export_records
-- The title records of the export that have an integer id.
SELECT record_no, integers[1] AS title_id, f[2] AS title_name, f[3] AS content_type, f[4] AS main_genre,
       TRY_CAST(integers[6] AS INTEGER) AS runtime_minutes
FROM export_records
WHERE kind = 'titles' AND integers[1] IS NOT NULL
