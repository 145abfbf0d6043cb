-- uses: displayed
SELECT * FROM displayed
