WITH billed AS (
    SELECT min(txn_time)::DATE AS billing_date,
        (min(txn_time) FILTER (succeeded))::DATE - billing_date AS wait,
        arg_min(amount, attempt_no) FILTER (succeeded) AS paid
    FROM payment_attempts
    WHERE txn_type = 0 AND order_id IN (SELECT order_id FROM recurring_orders)
    GROUP BY order_id
)
SELECT billing_date, count(*) AS order_count,
    count(*) FILTER (wait = 0) AS paid_same_day, count(*) FILTER (wait <= 3) AS paid_by_day_3,
    count(*) FILTER (wait <= 7) AS paid_by_day_7, count(*) FILTER (wait <= 14) AS paid_by_day_14,
    count(wait) AS paid_ever,
    coalesce(sum(paid) FILTER (wait > 0), 0)::DECIMAL(28, 2) AS recovered_amount,
    (20000 * paid_ever + order_count) // nullif(2 * order_count, 0) / 100 AS final_rate
FROM billed
GROUP BY billing_date
