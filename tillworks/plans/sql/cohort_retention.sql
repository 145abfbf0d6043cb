-- uses: stored_sales
WITH sold AS (
    SELECT customer_id, amount, min(month) OVER (PARTITION BY customer_id) AS cohort_month,
        date_diff('month', (cohort_month || '-01')::DATE, (month || '-01')::DATE) AS months_since
    FROM stored_sales
    WHERE customer_id IS NOT NULL AND month IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM sold GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(0, date_diff('month', (cohort_month || '-01')::DATE,
        (SELECT (max(month) || '-01')::DATE FROM stored_sales WHERE customer_id IS NOT NULL)
    ))) AS months_since
    FROM cohorts
)
SELECT cohort_month, months_since::INT AS months_since, cohort_customers,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_customers AS retention, coalesce(sum(amount), 0) AS revenue
FROM calendar LEFT JOIN sold USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_customers
