-- uses: typed_lines
WITH judged AS (
    SELECT *, line_no <> 1 AND NOT blank AS record,
        (fields[4] IS NOT NULL AND quantity IS NULL)
            OR (fields[6] IS NOT NULL AND unit_price IS NULL)
            OR (fields[7] IS NOT NULL AND customer_id IS NULL) AS bad_number
    FROM typed_lines
)
SELECT file_name, export_name,
    count(*) FILTER (record) AS records,
    count(*) FILTER (line_no <> 1 AND blank) AS blank_lines,
    count(*) FILTER (record AND len(fields) < 8) AS short_lines,
    count(*) FILTER (record AND len(fields) > 8) AS long_lines,
    count(*) FILTER (record AND len(fields) = 8 AND bad_number) AS bad_numbers,
    count(*) FILTER (record AND len(fields) = 8 AND NOT bad_number) AS sound_lines
FROM judged
GROUP BY ALL
