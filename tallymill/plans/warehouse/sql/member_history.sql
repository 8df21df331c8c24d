-- uses: member_rows
WITH openings AS (
    SELECT * FROM member_rows
    QUALIFY [country, plan, status]
            IS DISTINCT FROM lag([country, plan, status]) OVER (PARTITION BY member_id ORDER BY record_no)
)
SELECT member_id, (row_number() OVER history)::INTEGER AS version, country, plan, status,
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM openings
WINDOW history AS (PARTITION BY member_id ORDER BY record_no)
