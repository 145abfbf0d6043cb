-- uses: first_sales
SELECT * FROM first_sales
