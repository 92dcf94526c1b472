WITH runs AS (
    SELECT *, coalesce(max(attempt_no) FILTER (succeeded IS NOT FALSE) OVER (
        PARTITION BY order_id, txn_type ORDER BY attempt_no
        ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ), 0) AS last_break
    FROM payment_attempts
)
SELECT txn_type, pmt_method, least(attempt_no - last_break - 1, 10)::INT AS failures_before,
    count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM runs
GROUP BY 1, 2, 3
