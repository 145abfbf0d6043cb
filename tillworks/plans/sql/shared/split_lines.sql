SELECT *, trim(line_text, ' ') = '' AS blank,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field END,
            '')
    ) AS fields
FROM export_lines
