-- uses: export_records
-- Each member's latest usable country.
SELECT integers[1] AS member_id, arg_max(f[2], record_no) AS country
FROM export_records
WHERE kind = 'members' AND integers[1] IS NOT NULL AND upper(f[2]) NOT IN ('', 'NULL')
GROUP BY member_id
