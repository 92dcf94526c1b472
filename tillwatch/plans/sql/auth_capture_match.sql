WITH paid AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY txn_time, txn_id) AS step
    FROM payment_attempts
    WHERE succeeded AND order_id IN (SELECT order_id FROM payment_attempts WHERE txn_type = 7)
)
SELECT r.txn_id, r.order_id, r.amount, a.txn_id AS auth_txn_id, a.amount AS auth_amount,
    (sum(r.amount) OVER (PARTITION BY r.order_id, a.txn_id ORDER BY r.step))::DECIMAL(28, 2)
        AS captured_so_far,
    (captured_so_far <= a.amount) IS NOT TRUE AS uncovered
FROM (SELECT * FROM paid WHERE txn_type = 0) r
ASOF LEFT JOIN (SELECT * FROM paid WHERE txn_type = 7) a
    ON r.order_id = a.order_id AND r.step > a.step
