-- uses: clean_lines
SELECT customer_id, stock_code, count(DISTINCT quantity) AS rating
FROM clean_lines
GROUP BY ALL
