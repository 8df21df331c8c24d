-- uses: viewing_records
SELECT title_id, member_id, viewing_id, is_complete
FROM viewing_records
WHERE title_id IS NOT NULL AND member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id, member_id ORDER BY viewing_id NULLS LAST, is_complete) = 1
