WITH known AS (
    SELECT t.txn_id,
        bool_or(if(gateway_succeeded IN ('True', 'False'), gateway_succeeded = 'True',
            is_successful))
            AS paid_early
    FROM (SELECT *, txn_time::DATE + INTERVAL 30 HOUR AS deadline FROM payment_transactions) t
    LEFT JOIN gateway_report g ON g.token = t.token AND g.loaded_at < deadline
    WHERE t.loaded_at < deadline
    GROUP BY ALL
)
SELECT txn_time::DATE AS txn_date, pmt_method,
    count(known.txn_id) AS early_attempts, count(*) FILTER (paid_early) AS early_successes,
    (20000 * early_successes + early_attempts) // nullif(2 * early_attempts, 0) / 100 AS early_rate,
    count(*) AS final_attempts, count(*) FILTER (succeeded) AS final_successes,
    (20000 * final_successes + final_attempts) // nullif(2 * final_attempts, 0) / 100 AS final_rate
FROM payment_attempts
LEFT JOIN known USING (txn_id)
GROUP BY 1, 2
