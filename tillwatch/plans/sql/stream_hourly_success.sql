SELECT date_trunc('hour', txn_time) AS hour_start, txn_type, pmt_method,
    count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (NOT succeeded AND fraud_flag) AS fraud_failures,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM payment_attempts
GROUP BY 1, 2, 3
