-- Dated positive receipts, each with the order type that it resolves to.
SELECT *,
    coalesce(
        gateway_order_type,
        if(order_id IN (SELECT order_id FROM subscription_orders), 'SUB', 'BUY')
    ) AS order_type
FROM classified_transactions
WHERE txn_type = 0 AND amount > 0 AND txn_time IS NOT NULL
