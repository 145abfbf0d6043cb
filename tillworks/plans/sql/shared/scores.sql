-- uses: measures
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY frequency, customer_id) AS place FROM measures
), edges AS (
    SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
        quantile_cont(place, [0.25, 0.5, 0.75]) AS f,
        quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
    FROM placed
)
SELECT customer_id, recency, frequency, monetary,
    4 - (r[1] < recency)::INT - (r[2] < recency)::INT - (r[3] < recency)::INT AS r_score,
    1 + (f[1] < place)::INT + (f[2] < place)::INT + (f[3] < place)::INT AS f_score,
    1 + (m[1] < monetary)::INT + (m[2] < monetary)::INT + (m[3] < monetary)::INT AS m_score,
    r_score::VARCHAR || f_score || m_score AS rfm_segment,
    coalesce(r_score, 0) + f_score + m_score AS rfm_score
FROM placed, edges
