-- uses: run_documents
SELECT run_day, customer_id, stock_code, make_timestamp(epoch_us(min(stored_at))) AS offered_at
FROM run_documents
GROUP BY ALL
