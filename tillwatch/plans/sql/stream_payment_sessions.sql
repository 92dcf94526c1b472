WITH paused AS (
    SELECT *, lag(txn_time) OVER (PARTITION BY order_id ORDER BY txn_time) AS time_before
    FROM logged_attempts
), placed AS (
    SELECT *,
        max(txn_time) FILTER (time_before IS NULL OR txn_time > time_before + INTERVAL 20 MINUTE)
            OVER (PARTITION BY order_id ORDER BY txn_time) AS session_start
    FROM paused
)
SELECT order_id, session_start, max(txn_time) AS session_end, count(*) AS attempts,
    count(*) FILTER (is_successful) AS successes,
    coalesce(sum(amount) FILTER (is_successful AND txn_type = 0), 0)::DECIMAL(28, 2) AS paid_amount
FROM placed
GROUP BY ALL
