-- Real attempts as the log alone has them.
SELECT * FROM payment_transactions
WHERE txn_type IN (0, 7) AND amount > 0 AND order_id IS NOT NULL AND txn_time IS NOT NULL
