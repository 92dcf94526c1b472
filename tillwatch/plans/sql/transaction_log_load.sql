SELECT
    CASE
        WHEN order_id IS NULL THEN 'no_order' WHEN txn_time IS NULL THEN 'no_time'
        WHEN txn_type IS NULL THEN 'no_type' WHEN amount IS NULL THEN 'no_amount' ELSE 'loaded'
    END AS verdict,
    txn_time::DATE AS txn_date, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM payment_transactions
GROUP BY ALL
