SELECT txn_id, order_id,
    coalesce(
        gateway_sub_type,
        if(txn_type = 7, 'AUTH_ORIGINAL', if(amount < 10, 'CAPTURE_SHIPPING', 'CAPTURE_FOLLOW_UP'))
    ) AS sub_type
FROM classified_transactions
WHERE txn_type IN (0, 7) AND amount > 0
