-- Every staged row that counts in a funnel.
WITH entries AS (
    SELECT 'TryAuth' AS funnel, * FROM try_views
    WHERE txn_type = 7 AND stage IN ('AUTH_ORIGINAL', 'AUTH_MODIFIED')
    UNION ALL BY NAME
    SELECT 'TryShip' AS funnel, * FROM try_views WHERE stage = 'CAPTURE_SHIPPING'
    UNION ALL BY NAME
    SELECT if(order_type = 'BUY', 'Buy', 'Sub') AS funnel, * FROM purchase_history
    WHERE stage = 'CAPTURE_FULL'
        AND (order_type = 'BUY' OR order_id IN (SELECT order_id FROM first_attempt_orders))
)
SELECT funnel, order_id, pmt_method, first_date, seen_from, dated_only, txn_time::DATE AS txn_date,
    if(
        funnel = 'TryAuth',
        stage = 'AUTH_ORIGINAL',
        NOT (pmt_method = 'Credit Card' AND fraud_flag AND succeeded IS NOT TRUE)
    ) AS attempted,
    succeeded IS TRUE AS success
FROM entries
