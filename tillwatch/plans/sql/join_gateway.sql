SELECT txn_id, order_id, token,
    if(gateway_succeeded IN ('True', 'False'), gateway_succeeded = 'True', NULL) AS verdict,
    gateway_sub_type, gateway_order_type
FROM payment_transactions
LEFT JOIN gateway_report USING (token)
