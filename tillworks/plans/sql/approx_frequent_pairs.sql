-- uses: basket_items, basket_pairs
SELECT stock_code AS code_a, other_code AS code_b, together, baskets
FROM basket_pairs, (SELECT count(DISTINCT invoice_no) AS baskets FROM basket_items)
WHERE stock_code < other_code AND together * 500 >= baskets
