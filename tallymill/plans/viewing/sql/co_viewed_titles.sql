WITH audiences AS (
    SELECT title_id, member_id, count(*) OVER (PARTITION BY title_id) AS size
    FROM viewings
    WHERE title_id IS NOT NULL AND member_id IS NOT NULL
    GROUP BY title_id, member_id
),
pairs AS (
    SELECT a.title_id, b.title_id AS other_title_id, count(*) AS common_members,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences AS a JOIN audiences AS b ON a.member_id = b.member_id AND a.title_id <> b.title_id
    GROUP BY a.title_id, b.title_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT title_id, row_number() OVER (PARTITION BY title_id ORDER BY similarity DESC, other_title_id)::INTEGER AS rank,
       other_title_id, common_members, similarity
FROM pairs
QUALIFY rank <= 5
