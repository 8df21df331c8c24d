-- uses: retail_lines, order_lines, export_lines
-- The classified lines of all three delimited inputs.
SELECT 'retail_csv_lines' AS source, record_no, file_name, line, class FROM retail_lines
UNION ALL SELECT 'order_tbl_lines', record_no, file_name, line, class FROM order_lines
UNION ALL SELECT 'viewing_csv_lines', record_no, file_name, line, class FROM export_lines
