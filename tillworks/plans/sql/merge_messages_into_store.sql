-- uses: topic_lines
SELECT document_id, 'store' AS origin, * EXCLUDE (document_id) FROM sale_documents
UNION ALL
SELECT NULL, 'topic', * FROM (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
        country, total_amount
    FROM topic_lines
    EXCEPT SELECT * EXCLUDE (document_id) FROM sale_documents
    EXCEPT SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
)
