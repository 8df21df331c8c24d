SELECT DISTINCT viewing_id, loaded_at, member_id, title_id, is_complete, viewing_cost FROM viewings
