-- uses: cost_per_viewing_hour, cost_summary, labelled_film_costs, short_amounts
WITH summary(place, caption, content) AS (
    SELECT unnest(range(1, 8)),
           unnest(['=== SUMMARY ===', 'Films ranked:', 'Mean cost per hour:', 'Total production cost:',
                   'Total hours watched:', 'Best return:', 'Worst return:']),
           unnest([NULL,
                   films::VARCHAR,
                   (SELECT short FROM short_amounts WHERE amount = avg_cost_per_hour) || '/h',
                   (SELECT short FROM short_amounts WHERE amount = total_cost),
                   total_hours::VARCHAR::DECIMAL(38, 1) || 'h',
                   best_title || ' - '
                       || (SELECT short FROM short_amounts WHERE amount = best_cost_per_hour) || '/h',
                   worst_title || ' - '
                       || (SELECT short FROM short_amounts WHERE amount = worst_cost_per_hour) || '/h'])
    FROM cost_summary
    WHERE films > 0
    UNION ALL
    SELECT unnest(range(1, 6)),
           unnest(['No film qualifies for the ranking.', 'To be ranked, a film needs:',
                   '- a well-formed line in a titles file', '- viewings that add up to a positive time',
                   '- a runtime that is missing or above zero']),
           NULL
    FROM cost_summary
    WHERE films = 0
),
lines(part, place, caption, content) AS (
    VALUES (1, 1, '=== PRODUCTION COST PER HOUR WATCHED ===', NULL),
           (1, 2, 'Films with the cheapest hours come first', NULL),
           (1, 3, E'Rank\tTitle id\tFilm\tHours\tCost\tCost per hour\tRating', NULL),
           (1, 4, E'----\t--------\t----\t-----\t----\t-------------\t------', NULL),
           (3, 0, '', NULL)
    UNION ALL
    SELECT 2, rank, NULL,
           concat_ws(chr(9), rank, title_id,
                     '"' || if(length(title_name) > 40, title_name[1:37] || '...', title_name) || '"',
                     watch_hours::VARCHAR::DECIMAL(38, 1) || 'h', cost, hourly_cost, roi_stars)
    FROM cost_per_viewing_hour JOIN labelled_film_costs USING (title_id)
    UNION ALL
    SELECT 3, place, caption, content FROM summary
)
SELECT row_number() OVER (ORDER BY part, place)::INTEGER AS line_no, caption, content FROM lines
