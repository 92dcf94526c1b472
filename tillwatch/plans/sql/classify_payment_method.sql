SELECT txn_id, ec_type,
    CASE
        WHEN contains(lower(ec_type), 'paypal') THEN 'PayPal'
        WHEN contains(lower(ec_type), 'applepay') THEN 'Apple Pay'
        ELSE 'Credit Card'
    END AS pmt_method
FROM payment_transactions
