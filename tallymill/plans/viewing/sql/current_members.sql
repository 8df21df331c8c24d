-- uses: member_rows
-- The latest row of each member.
SELECT * FROM member_rows QUALIFY record_no = max(record_no) OVER (PARTITION BY member_id)
