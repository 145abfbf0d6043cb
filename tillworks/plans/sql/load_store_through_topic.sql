-- uses: clean_lines
SELECT * REPLACE (
    quantity::BIGINT AS quantity, strftime(invoice_date, '%Y-%m-%dT%H:%M:00.000Z') AS invoice_date)
FROM clean_lines
