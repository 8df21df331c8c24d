-- Every member row that has an id, with its text cleaned.
SELECT member_id, record_no, signup_date, loaded_at,
       nullif(regexp_replace(COLUMNS(['country', 'plan', 'status']),
                             '(?i)^[\x00-\x20]*null[\x00-\x20]*$|^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM members
WHERE member_id IS NOT NULL
