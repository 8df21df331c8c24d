-- uses: retail_lines
SELECT row_number() OVER (ORDER BY f[2] DESC, record_no) AS position, f[2] AS order_id, record_no, line
FROM retail_lines
WHERE class = 'record'
