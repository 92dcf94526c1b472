WITH dated AS (
    SELECT * FROM try_transactions WHERE order_id IS NOT NULL AND txn_time IS NOT NULL
), auths AS (
    SELECT order_id, first_date, min(txn_time) FILTER (txn_type = 7 AND succeeded) AS authorized_at
    FROM dated
    GROUP BY ALL
), shipments AS (
    SELECT order_id, min(txn_time) AS shipped_at
    FROM dated JOIN auths USING (order_id)
    WHERE succeeded AND stage = 'CAPTURE_SHIPPING' AND txn_time >= authorized_at
    GROUP BY ALL
), captures AS (
    SELECT order_id, min(txn_time)::DATE AS captured_on
    FROM dated JOIN shipments USING (order_id)
    WHERE succeeded AND stage IN ('CAPTURE_FOLLOW_UP', 'FORCE_CAPTURE') AND txn_time >= shipped_at
    GROUP BY ALL
)
SELECT date_trunc('week', first_date)::DATE AS week_start, count(*) AS order_count,
    count(authorized_at) AS authorized, count(shipped_at) AS shipped,
    count(captured_on) AS captured,
    avg(captured_on - first_date) AS mean_days_to_capture
FROM auths
LEFT JOIN shipments USING (order_id)
LEFT JOIN captures USING (order_id)
GROUP BY ALL
