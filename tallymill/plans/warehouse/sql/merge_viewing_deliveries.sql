-- uses: latest_viewings
SELECT viewing_id, member_id, title_id, start_date_id, seconds AS watch_seconds, is_complete, viewing_cost, loaded_at,
       (SELECT count(DISTINCT loaded_at) FROM viewings WHERE viewing_id = latest.viewing_id) AS versions
FROM latest_viewings AS latest
