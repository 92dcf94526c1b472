WITH by_order AS (
    SELECT order_id, count(*) AS auth_count, first(a ORDER BY txn_time, txn_id) AS opening,
        first(a ORDER BY txn_time, txn_id) FILTER (is_successful) AS approved,
        bool_and(is_successful) AS never_failed
    FROM logged_attempts a
    WHERE txn_type = 7
    GROUP BY order_id
)
SELECT order_id, auth_count, opening.txn_time AS first_time, opening.amount AS first_amount,
    approved.txn_time AS approved_time,
    CASE
        WHEN opening.is_successful THEN 'first_try'
        WHEN approved.amount < opening.amount THEN 'lowered'
        WHEN approved.is_successful THEN 'retried'
        WHEN NOT never_failed THEN 'declined'
        ELSE 'unknown'
    END AS auth_state
FROM by_order
