SELECT txn_id, order_id, txn_time, txn_type, amount, gateway_sub_type, gateway_order_type,
    if(gateway_succeeded IN ('True', 'False'), gateway_succeeded = 'True', is_successful)
        AS succeeded,
    coalesce(contains(lower(message), 'fraud'), false) AS fraud_flag,
    pmt_method
FROM payment_transactions
JOIN classify_payment_method USING (txn_id)
LEFT JOIN gateway_report USING (token)
