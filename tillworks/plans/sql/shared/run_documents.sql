SELECT *, make_timestamp(epoch_us(stored_at))::DATE AS run_day
FROM recommendation_documents
WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND stored_at IS NOT NULL
