-- uses: topic_lines
WITH sent AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
        country, total_amount
    FROM topic_lines
), kept AS (
    SELECT * EXCLUDE (document_id) FROM sale_documents
), tagged AS (
    SELECT invoice_no, 'message' AS tag FROM sent
    UNION ALL SELECT invoice_no, 'document' FROM kept
    UNION ALL SELECT invoice_no, 'unstored' FROM (FROM sent EXCEPT ALL FROM kept)
    UNION ALL SELECT invoice_no, 'surplus' FROM (FROM kept EXCEPT ALL FROM sent)
)
SELECT invoice_no,
    count(*) FILTER (tag = 'message') AS messages, count(*) FILTER (tag = 'document') AS documents,
    count(*) FILTER (tag = 'unstored') AS unstored, count(*) FILTER (tag = 'surplus') AS surplus,
    CASE WHEN documents = 0 THEN 'topic_only' WHEN messages = 0 THEN 'store_only'
        WHEN unstored + surplus = 0 THEN 'equal' ELSE 'different' END AS status
FROM tagged
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
