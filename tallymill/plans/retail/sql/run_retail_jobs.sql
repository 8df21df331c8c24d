-- uses: sale_records
WITH sold AS (SELECT * FROM sale_records WHERE sales IS NOT NULL),
jobs(job, output_rows, grand_total) AS (
    SELECT 'profit_by_customer', count(DISTINCT customer_name), sum(profit) FROM sale_records WHERE profit IS NOT NULL
    UNION ALL SELECT 'sales_by_date_state', count(DISTINCT (order_date, state)), sum(sales) FROM sold
    UNION ALL SELECT 'sales_by_date_postal_code', count(DISTINCT (order_date, postal_code)), sum(sales) FROM sold
    UNION ALL SELECT 'sales_by_date_category', count(DISTINCT (order_date, category)), sum(sales) FROM sold
    UNION ALL SELECT 'order_stats', count(DISTINCT order_id), sum(quantity) FROM sale_records
)
SELECT job, output_rows, coalesce(grand_total, 0)::DOUBLE AS grand_total FROM jobs
