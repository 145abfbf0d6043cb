-- uses: customer_numbers
SELECT * FROM customer_numbers
