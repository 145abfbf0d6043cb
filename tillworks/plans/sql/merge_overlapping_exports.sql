SELECT * EXCLUDE (export_name, times), max(times) AS copies
FROM (SELECT *, count(*) AS times FROM invoice_lines GROUP BY ALL)
GROUP BY ALL
