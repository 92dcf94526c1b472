WITH windows AS (
    SELECT order_id, txn_time::DATE AS txn_date, txn_time AS peak_time,
        count(*) OVER recent AS peak_attempts,
        count(*) FILTER (NOT succeeded) OVER recent AS peak_failures
    FROM payment_attempts
    WINDOW recent AS (PARTITION BY order_id ORDER BY epoch_us(txn_time) RANGE 599999999 PRECEDING)
)
SELECT * FROM windows
WHERE peak_attempts >= 4
QUALIFY row_number() OVER (
    PARTITION BY order_id, txn_date ORDER BY peak_attempts DESC, peak_time
) = 1
