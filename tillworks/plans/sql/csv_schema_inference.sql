-- uses: split_lines
WITH cells AS (
    SELECT file_name, place::INT AS position, if(line_no = 1, fields[place], NULL) AS heading,
        if(line_no = 1 OR blank, NULL, fields[place]) AS cell,
        regexp_full_match(cell, '[+-]?\d+') AS digits
    FROM split_lines, range(1, 9) AS places(place)
)
SELECT file_name, position, max(heading) AS header_name, count(cell) AS filled,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(cell AS INT)) FILTER (digits) THEN 'int'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (digits) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, position
