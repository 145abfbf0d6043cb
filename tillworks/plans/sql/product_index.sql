-- uses: product_numbers
SELECT * FROM product_numbers
