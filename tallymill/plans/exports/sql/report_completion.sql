-- uses: completion_rate_by_genre_country, join_coverage
WITH lines(part, place, caption, content) AS (
    VALUES (1, 1, '=== COMPLETION RATE BY GENRE AND COUNTRY ===', NULL),
           (1, 2, E'Genre#Country\tRate\t(Completed/Total)', NULL),
           (1, 3, E'-------------\t----\t-----------------', NULL),
           (3, 1, '', NULL),
           (3, 2, '=== COVERAGE ===', NULL)
    UNION ALL
    SELECT 2, position, NULL, printf(E'%s#%s\t%.1f%%\t(%d/%d)', main_genre, country, completion_pct, completed, total)
    FROM completion_rate_by_genre_country
    UNION ALL
    SELECT 4, unnest(range(5)),
           unnest(['Titles with a genre:', 'Members with a country:', 'Title and member pairs viewed:',
                   'Pairs with both genre and country:', 'Genre and country groups:']),
           unnest([titles_with_genre, members_with_country, viewing_pairs, matched_pairs, n_groups])::VARCHAR
    FROM join_coverage
)
SELECT row_number() OVER (ORDER BY part, place)::INTEGER AS line_no, caption, content FROM lines
