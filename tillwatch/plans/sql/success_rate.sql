SELECT txn_time::DATE AS txn_date, txn_type,
    count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM payment_attempts
GROUP BY 1, 2
