WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY txn_type ORDER BY amount) - 1 AS smaller,
        count(*) OVER (PARTITION BY txn_type) AS total
    FROM payment_attempts
)
SELECT txn_type, (1 + 10 * smaller // total)::INT AS decile,
    min(amount) AS min_amount, max(amount) AS max_amount,
    count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (NOT succeeded AND fraud_flag) AS fraud_failures,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM ranked
GROUP BY 1, 2
