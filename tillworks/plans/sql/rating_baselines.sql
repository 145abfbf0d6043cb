-- uses: ratings
WITH grouped AS (
    SELECT 'overall_mean' AS predictor, '' AS peers, rating FROM ratings
    UNION ALL SELECT 'customer_mean', customer_id::VARCHAR, rating FROM ratings
    UNION ALL SELECT 'product_mean', stock_code, rating FROM ratings
), errors AS (
    SELECT predictor, rating,
        rating - (sum(rating) OVER alike - rating) / nullif(count(*) OVER alike - 1, 0) AS miss
    FROM grouped
    WINDOW alike AS (PARTITION BY predictor, peers)
)
SELECT predictor, count(miss) AS scored, count(rating) - count(miss) AS dropped,
    sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (VALUES ('overall_mean'), ('customer_mean'), ('product_mean')) AS predictors(predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
