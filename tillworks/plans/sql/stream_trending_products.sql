-- uses: topic_lines
WITH counted AS (
    SELECT sold_at::DATE - back::INT AS window_start, stock_code, count(*) AS line_count
    FROM topic_lines, range(7) AS shifts(back)
    WHERE sold_at IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER (
        PARTITION BY window_start ORDER BY line_count DESC, stock_code))::INT AS position,
    stock_code, line_count
FROM counted
QUALIFY position <= 10
