-- uses: measures
SELECT * FROM measures
