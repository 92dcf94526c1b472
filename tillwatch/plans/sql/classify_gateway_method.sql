SELECT txn_id, ec_type,
    if(contains(lower(ec_type), 'applepay'), 'ApplePay', 'Credit Card') AS gateway_method
FROM payment_transactions
