-- uses: clean_lines
SELECT DISTINCT invoice_no, stock_code FROM clean_lines
