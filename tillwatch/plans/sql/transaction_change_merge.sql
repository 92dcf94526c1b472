WITH deciding AS (
    SELECT * FROM transaction_changes
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC) = 1
)
SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS last_change_id
FROM payment_transactions ANTI JOIN deciding USING (txn_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at), change_id FROM deciding WHERE op <> 'D'
