-- uses: clean_lines
SELECT DISTINCT customer_id, stock_code, quantity FROM clean_lines
