-- uses: export_lines
WITH wide AS (
    SELECT *, [i FOR i IN range(3, len(f) - 7) IF lower(f[i]) IN ('film', 'series', 'documentary', 'short')][1] AS t
    FROM export_lines
    WHERE kind = 'titles' AND len(f) > 11
      AND regexp_full_match(f[1], '[+-]?\d+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND (f[-2] = '' OR (regexp_full_match(f[-2], '\d{4}-\d\d-\d\d') AND year(TRY_CAST(f[-2] AS DATE)) > 0))
)
SELECT record_no, f[1]::BIGINT AS title_id,
       regexp_replace(array_to_string(raw[2:t - 1], ','), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title_name,
       f[t] AS content_type,
       f[t + 1] AS main_genre,
       regexp_replace(array_to_string(raw[t + 2:-7], ','), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS secondary_genres,
       if(regexp_full_match(f[-6], '[+-]?\d+'), TRY_CAST(f[-6] AS INTEGER), NULL) AS runtime_minutes
FROM wide
WHERE t IS NOT NULL
