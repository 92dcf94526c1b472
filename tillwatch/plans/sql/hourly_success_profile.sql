SELECT isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour, txn_type, pmt_method,
    count(*) AS attempts, count(DISTINCT order_id) AS order_count,
    count(*) FILTER (succeeded) AS successes,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM (SELECT *, timezone('Asia/Jerusalem', timezone('UTC', txn_time)) AS clock
    FROM payment_attempts)
GROUP BY 1, 2, 3, 4
