-- uses: topic_lines
WITH paused AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (
        PARTITION BY msg_key ORDER BY logged_at) > 600000000 AS after_pause
    FROM topic_lines
    WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msg_key ORDER BY logged_at) AS run
    FROM paused
)
SELECT msg_key, min(logged_at) AS first_logged, max(logged_at) AS last_logged, count(*) AS messages,
    coalesce(sum(total_amount), 0) AS total_amount
FROM numbered
GROUP BY msg_key, run
