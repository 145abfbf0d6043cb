-- uses: current_lists, model_lists
WITH held AS (
    SELECT customer_id, list(stock_code ORDER BY position) AS codes FROM current_lists GROUP BY ALL
), wanted AS (
    SELECT customer_id, list(stock_code ORDER BY position) AS codes
    FROM model_lists WHERE stock_code <> '' GROUP BY ALL
), compared AS (
    SELECT customer_id, coalesce(held.codes, []) AS was, coalesce(wanted.codes, []) AS stock_codes,
        len(list_intersect(was, stock_codes)) AS shared
    FROM customer_factors LEFT JOIN held USING (customer_id) LEFT JOIN wanted USING (customer_id)
    WHERE customer_id <> 0
)
SELECT customer_id,
    CASE WHEN was = [] THEN 'new' WHEN list_sort(was) = list_sort(stock_codes) THEN 'reordered'
        ELSE 'changed' END AS status,
    len(stock_codes) - shared AS added, len(was) - shared AS removed, stock_codes
FROM compared
WHERE was <> stock_codes
