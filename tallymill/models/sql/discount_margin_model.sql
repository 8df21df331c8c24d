-- uses: trimmed_order_rows
SELECT sub_category, count(*) AS rows_used,
       regr_intercept(profit / sales, discount) AS intercept, regr_slope(profit / sales, discount) AS slope,
       if(slope < -0.000001, -intercept / slope, NULL) AS break_even_discount
FROM trimmed_order_rows
WHERE sub_category IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL AND sales > 0
GROUP BY sub_category
HAVING count(DISTINCT discount) >= 2
