-- uses: model_lists, clean_lines
SELECT * FROM model_lists SEMI JOIN clean_lines USING (customer_id)
WHERE customer_id <> 0 AND stock_code <> ''
