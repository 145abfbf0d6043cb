-- uses: scores
SELECT coalesce(rfm_segment, 'unknown') AS rfm_segment, count(*) AS customers,
    sum(monetary) AS revenue,
    sum(monetary) / nullif((SELECT sum(monetary) FROM scores), 0) AS revenue_share,
    avg(recency) AS mean_recency, avg(frequency) AS mean_frequency
FROM scores
GROUP BY 1
