-- uses: scores
WITH extent AS (
    SELECT min(rfm_score) - (min(rfm_score) = max(rfm_score))::INT / 2 AS low,
        max(rfm_score) + (min(rfm_score) = max(rfm_score))::INT / 2 AS high
    FROM scores
), bins AS (
    SELECT bin::INT AS bin, low + (high - low) * bin / 12 AS bin_low,
        low + (high - low) * (bin + 1) / 12 AS bin_high
    FROM extent, range(12) AS numbers(bin)
    WHERE low IS NOT NULL
)
SELECT *, (
    SELECT count(*) FROM scores WHERE rfm_score >= bin_low AND (rfm_score < bin_high OR bin = 11)
) AS customers
FROM bins
