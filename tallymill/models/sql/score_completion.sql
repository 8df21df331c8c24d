-- uses: latest_viewings
WITH terms AS (
    SELECT feature,
           CASE WHEN feature = 'title_id' THEN title_id::VARCHAR
                WHEN feature = 'member_id' THEN member_id::VARCHAR
                WHEN feature IN ('intercept', 'runtime_minutes', 'age') THEN ''
                ELSE regexp_replace(level, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS value,
           arg_max(if(isfinite(weight), weight, 0), record_no) AS weight
    FROM completion_model
    GROUP BY ALL
), inputs AS (
    SELECT viewing_id,
           unnest(['intercept', 'runtime_minutes', 'age', 'title_id', 'member_id', 'main_genre', 'country',
                   'main_device']) AS feature,
           regexp_replace(unnest(['', '', '', title_id::VARCHAR, member_id::VARCHAR, main_genre, country, main_device]),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value,
           unnest([1, runtime_minutes, age, 1, 1, 1, 1, 1]) AS amount
    FROM latest_viewings
    LEFT JOIN (FROM titles QUALIFY record_no = max(record_no) OVER (PARTITION BY title_id)) USING (title_id)
    LEFT JOIN (FROM members QUALIFY record_no = max(record_no) OVER (PARTITION BY member_id)) USING (member_id)
)
SELECT viewing_id, 1 / (1 + exp(-coalesce(sum(amount * weight), 0))) AS probability
FROM inputs LEFT JOIN terms USING (feature, value)
GROUP BY viewing_id
