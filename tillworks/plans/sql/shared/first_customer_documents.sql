SELECT *
FROM recommendation_documents
WHERE customer_id = (SELECT arg_min(customer_id, recommendation_id) FROM recommendation_documents)
