-- uses: offered
WITH listed AS (
    SELECT customer_id, run_day, list(stock_code) AS codes FROM offered GROUP BY ALL
), paired AS (
    SELECT *, lag(run_day) OVER history AS previous_day, lag(codes) OVER history AS previous_codes
    FROM listed
    WINDOW history AS (PARTITION BY customer_id ORDER BY run_day)
)
SELECT customer_id, run_day, previous_day, len(list_intersect(codes, previous_codes)) AS kept,
    len(codes) - kept AS added, len(previous_codes) - kept AS removed,
    kept / (kept + added + removed) AS jaccard
FROM paired
WHERE previous_day IS NOT NULL
