-- uses: run_documents
WITH latest AS (
    SELECT * FROM run_documents
    QUALIFY run_day = max(run_day) OVER (PARTITION BY customer_id) AND row_number() OVER (
        PARTITION BY customer_id, run_day, stock_code ORDER BY recommendation_id DESC) = 1
)
SELECT *, (row_number() OVER (
    PARTITION BY customer_id
    ORDER BY nullif(predicted_rating::VARCHAR, 'nan')::DOUBLE DESC NULLS LAST, stock_code
))::INT AS position
FROM latest
