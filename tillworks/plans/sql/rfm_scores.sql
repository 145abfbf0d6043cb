-- uses: scores
SELECT * FROM scores
