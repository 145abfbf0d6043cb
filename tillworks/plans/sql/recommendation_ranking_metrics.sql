-- uses: current_lists, stored_sales
WITH later AS (
    SELECT DISTINCT customer_id, stock_code
    FROM stored_sales
    JOIN (SELECT DISTINCT customer_id, run_day FROM current_lists) USING (customer_id)
    WHERE sold_at::DATE > run_day AND stock_code IS NOT NULL
)
SELECT customer_id, count(*) AS relevant, count(position) AS hits,
    count(position) / 10 AS precision_at_10, count(position) / count(*) AS recall_at_10,
    coalesce(sum(1 / log2(position + 1)), 0) / list_sum(
        list_transform(range(least(10, count(*))), lambda place: 1 / log2(place + 2))) AS ndcg_at_10
FROM later LEFT JOIN (FROM current_lists WHERE position <= 10) USING (customer_id, stock_code)
GROUP BY customer_id
