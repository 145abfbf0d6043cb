-- uses: stored_sales
WITH month_ends AS (
    SELECT month, max(sold_at) AS latest FROM stored_sales WHERE month IS NOT NULL GROUP BY month
), measured AS (
    SELECT month_ends.month, customer_id,
        (epoch_us(latest) - epoch_us(max(sold_at))) // 86400000000 AS recency,
        row_number() OVER (
            PARTITION BY month_ends.month
            ORDER BY count(DISTINCT invoice_no), customer_id) AS place,
        round(sum(amount), 4) AS monetary
    FROM month_ends JOIN stored_sales ON sold_at <= latest
    WHERE customer_id IS NOT NULL
    GROUP BY month_ends.month, latest, customer_id
), edges AS (
    SELECT month, quantile_cont(recency, [0.25, 0.5, 0.75]) AS r,
        quantile_cont(place, [0.25, 0.5, 0.75]) AS f,
        quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
    FROM measured
    GROUP BY month
), scored AS (
    SELECT month, customer_id, (6 - len(list_filter(r, lambda edge: edge < recency))
        + len(list_filter(f, lambda edge: edge < place))
        + len(list_filter(m, lambda edge: edge < monetary)))::INT AS to_score
    FROM measured JOIN edges USING (month)
), moves AS (
    SELECT month, lag(to_score, 1, 0) OVER (PARTITION BY customer_id ORDER BY month) AS from_score,
        to_score
    FROM scored
)
SELECT *, count(*) AS customers FROM moves GROUP BY ALL
