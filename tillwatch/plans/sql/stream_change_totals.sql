SELECT txn_time::DATE AS txn_date, txn_type, count(*) AS txn_count,
    count(*) FILTER (is_successful) AS successes,
    coalesce(sum(amount) FILTER (is_successful), 0)::DECIMAL(28, 2) AS successful_amount
FROM transaction_change_merge
GROUP BY ALL
