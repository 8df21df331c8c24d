-- uses: viewing_facts, current_titles
WITH chart AS (
    SELECT date_trunc('week', start_date)::DATE AS week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY sum(seconds) DESC, title_id)::INTEGER AS rank,
           title_id, sum(seconds) / 3600 AS watch_hours
    FROM viewing_facts JOIN current_titles USING (title_id)
    WHERE start_date IS NOT NULL
    GROUP BY week_start, title_id
    HAVING sum(seconds) > 0
    QUALIFY rank <= 10
)
SELECT *,
       (SELECT rank FROM chart WHERE title_id = c.title_id AND week_start = c.week_start - 7) AS previous_rank,
       (SELECT count(*)::INTEGER FROM chart WHERE title_id = c.title_id AND week_start <= c.week_start)
           AS weeks_in_chart
FROM chart AS c
