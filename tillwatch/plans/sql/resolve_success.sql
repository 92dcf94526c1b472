SELECT txn_id, j.order_id, is_successful, verdict, coalesce(verdict, is_successful) AS succeeded
FROM join_gateway j
JOIN payment_transactions USING (txn_id)
