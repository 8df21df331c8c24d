-- uses: title_hours
WITH listed AS (
    SELECT DISTINCT title_id, watch_hours, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genre
    FROM title_hours, unnest(list_append(string_split(secondary_genres, ','), main_genre)) AS entries(entry)
    WHERE watch_hours > 0 AND upper(genre) NOT IN ('', 'NULL')
)
SELECT genre, count(*) AS titles, sum(watch_hours) AS full_hours, sum(watch_hours / shares) AS shared_hours
FROM (SELECT *, count(*) OVER (PARTITION BY title_id) AS shares FROM listed)
GROUP BY genre
