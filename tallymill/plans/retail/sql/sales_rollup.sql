-- uses: trimmed_order_rows
SELECT (4 - grouping(order_year) - grouping(region) - grouping(state) - grouping(category))::INTEGER AS level,
       order_year, region, state, category,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(sales), 0)::DOUBLE AS total_sales,
       coalesce(sum(profit), 0)::DOUBLE AS total_profit
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM trimmed_order_rows)
GROUP BY ROLLUP (order_year, region, state, category)
