SELECT txn_id, t.token, g.loaded_at AS response_loaded_at,
    if(gateway_succeeded IN ('True', 'False'), gateway_succeeded = 'True', is_successful)
        AS succeeded
FROM payment_transactions t
LEFT JOIN gateway_report g ON g.token = t.token
    AND g.loaded_at BETWEEN t.loaded_at - INTERVAL 1 HOUR AND t.loaded_at + INTERVAL 24 HOUR
WHERE t.token IS NOT NULL
