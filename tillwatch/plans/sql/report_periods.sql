SELECT p.*, (
    SELECT count(*) FROM payment_transactions WHERE txn_time::DATE BETWEEN d_start AND d_end
) AS txn_count
FROM comparison_periods p
