-- uses: judged_lines
WITH priced AS (
    SELECT *, quantity * unit_price AS amount FROM judged_lines
    WHERE quantity IS NOT NULL AND unit_price > 0 AND unit_price::VARCHAR <> 'nan'
)
SELECT coalesce(strftime(sold_at, '%Y-%m'), 'unknown') AS month,
    sum(if(clean, amount, 0)) AS kept_amount,
    sum(if(quantity > 0 AND customer_id IS NULL, amount, 0)) AS guest_amount,
    sum(if(quantity > 0 AND customer_id IS NOT NULL AND NOT clean, amount, 0)) AS incomplete_amount,
    sum(if(quantity <= 0, amount, 0)) AS returned_amount,
    sum(amount) AS net_amount
FROM priced
GROUP BY ALL
