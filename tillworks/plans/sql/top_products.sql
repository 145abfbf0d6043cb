-- uses: best_sellers
SELECT * FROM best_sellers
