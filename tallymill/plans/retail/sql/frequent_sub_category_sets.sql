-- uses: trimmed_order_rows
-- Each step extends the frequent sets of every order by one later sub-category of that order.
WITH RECURSIVE entries AS (
    SELECT DISTINCT order_id, sub_category
    FROM trimmed_order_rows
    WHERE order_id IS NOT NULL AND sub_category IS NOT NULL
),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM entries),
held(order_id, items, orders) AS (
    SELECT order_id, [sub_category], count(*) OVER (PARTITION BY sub_category) FROM entries
    UNION ALL
    SELECT held.order_id, list_append(items, sub_category), count(*) OVER (PARTITION BY items, sub_category)
    FROM held
    JOIN entries ON entries.order_id = held.order_id AND sub_category > items[-1]
    WHERE orders >= 5 AND orders * 1000 >= (SELECT n FROM baskets)
)
SELECT DISTINCT array_to_string(items, '|') AS sub_categories, len(items)::INTEGER AS set_size, orders,
       orders / (SELECT n FROM baskets) AS support
FROM held
WHERE orders >= 5 AND orders * 1000 >= (SELECT n FROM baskets)
