-- uses: score_bins
SELECT * FROM score_bins
