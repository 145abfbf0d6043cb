-- uses: judged_lines
WITH counted AS (
    SELECT export_name, count(*) AS copies, max(if(clean, quantity * unit_price, 0)) AS amount,
        (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
            country) AS line
    FROM judged_lines
    GROUP BY export_name, line
), exports AS (
    SELECT export_name, count(*) AS size FROM invoice_lines GROUP BY ALL
), common AS (
    SELECT a.export_name AS name_a, b.export_name AS name_b, a.amount,
        least(a.copies, b.copies) AS copies
    FROM counted AS a JOIN counted AS b ON a.line IS NOT DISTINCT FROM b.line
)
SELECT a.export_name AS export_a, b.export_name AS export_b, a.size AS rows_a, b.size AS rows_b,
    count(copies) AS shared_lines, coalesce(sum(copies), 0)::BIGINT AS shared_rows,
    coalesce(sum(copies * amount), 0) AS shared_revenue
FROM exports AS a
JOIN exports AS b ON a.export_name < b.export_name
LEFT JOIN common ON name_a = a.export_name AND name_b = b.export_name
GROUP BY ALL
