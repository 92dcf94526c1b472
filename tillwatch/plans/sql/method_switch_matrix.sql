SELECT f.txn_type, f.pmt_method AS from_method, coalesce(n.pmt_method, 'none') AS to_method,
    count(*) AS failures, count(*) FILTER (n.succeeded) AS next_successes,
    median(epoch_us(n.txn_time) - epoch_us(f.txn_time)) / 1e6 AS median_gap_seconds
FROM payment_attempts f
LEFT JOIN payment_attempts n
    ON n.order_id = f.order_id AND n.txn_type = f.txn_type AND n.attempt_no = f.attempt_no + 1
WHERE NOT f.succeeded
GROUP BY ALL
