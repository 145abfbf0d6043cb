-- uses: best_customers
SELECT * FROM best_customers
