-- uses: basket_items
SELECT a.stock_code, b.stock_code AS other_code, count(*) AS together
FROM basket_items AS a
JOIN basket_items AS b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY ALL
