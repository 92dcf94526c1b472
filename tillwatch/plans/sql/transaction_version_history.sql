WITH entries AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY txn_id ORDER BY change_id NULLS FIRST) AS valid_to
    FROM (
        SELECT * FROM payment_transactions
        UNION ALL BY NAME
        SELECT DISTINCT * FROM transaction_changes WHERE op IN ('I', 'U', 'D')
    )
)
SELECT txn_id,
    (row_number() OVER (PARTITION BY txn_id ORDER BY change_id NULLS FIRST))::INT AS version_no,
    order_id, txn_time, txn_type, amount, is_successful, ec_type, token,
    coalesce(changed_at, loaded_at) AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM entries
WHERE op IS DISTINCT FROM 'D'
