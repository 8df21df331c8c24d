-- uses: viewing_facts, current_titles, current_members
WITH days AS (
    SELECT member_id, start_date - row_number() OVER (PARTITION BY member_id ORDER BY start_date)::INTEGER AS streak
    FROM viewing_facts
    WHERE start_date IS NOT NULL
    GROUP BY member_id, start_date
),
streaks AS (SELECT member_id, count(*)::INTEGER AS length FROM days GROUP BY member_id, streak),
genres AS (
    SELECT member_id, main_genre, count(*) AS n
    FROM viewing_facts JOIN current_titles USING (title_id)
    WHERE main_genre IS NOT NULL
    GROUP BY ALL
)
SELECT m.member_id, count(viewing_id) AS viewings, count(DISTINCT title_id) AS titles,
       coalesce(sum(seconds), 0) / 3600 AS watch_hours, avg(done::INTEGER) * 100 AS completion_pct,
       max(start_date) AS last_date,
       (SELECT coalesce(max(length), 0) FROM streaks WHERE member_id = m.member_id) AS longest_streak,
       (SELECT first(main_genre ORDER BY n DESC, main_genre) FROM genres WHERE member_id = m.member_id)
           AS favourite_genre
FROM current_members AS m LEFT JOIN viewing_facts AS v ON v.member_id = m.member_id
GROUP BY m.member_id
