-- uses: trimmed_order_rows
WITH daily AS (
    SELECT order_date, category, sum(sales) AS sales
    FROM trimmed_order_rows
    WHERE order_date IS NOT NULL AND category IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
)
SELECT day.order_date, day.category, day.sales::DOUBLE AS total_sales,
       (sum(other.sales) FILTER (day.order_date - other.order_date < 7))::DOUBLE AS sales_7d,
       (sum(other.sales) FILTER (year(day.order_date) = year(other.order_date)))::DOUBLE AS sales_ytd,
       (sum(other.sales) FILTER (day.order_date - other.order_date = 364))::DOUBLE AS sales_year_before
FROM daily AS day
JOIN daily AS other ON other.category = day.category AND other.order_date <= day.order_date
GROUP BY day.order_date, day.category, day.sales
