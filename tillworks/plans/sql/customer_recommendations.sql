-- uses: first_customer_documents
SELECT * FROM first_customer_documents
