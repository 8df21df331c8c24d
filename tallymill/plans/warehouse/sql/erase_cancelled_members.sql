-- uses: current_members
SELECT v.viewing_id, v.loaded_at,
       if(c.member_id IS NULL, v.member_id, NULL) AS member_id,
       if(c.member_id IS NULL, v.device_id, NULL) AS device_id,
       if(c.member_id IS NULL, v.location_id, NULL) AS location_id,
       v.title_id, v.viewing_cost, c.member_id IS NOT NULL AS erased
FROM viewings AS v
LEFT JOIN (SELECT member_id FROM current_members WHERE status = 'cancelled') AS c ON v.member_id = c.member_id
