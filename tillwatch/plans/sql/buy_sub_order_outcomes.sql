SELECT order_type, order_id, pmt_method, first_date,
    bool_or(pmt_method <> 'Credit Card' OR succeeded IS TRUE OR NOT fraud_flag) AS attempted,
    bool_or(succeeded IS TRUE) AS success,
    bool_or(order_type = 'BUY' OR (order_id IN (SELECT * FROM first_attempt_orders)) IS TRUE)
        AS in_report
FROM purchase_transactions
WHERE stage = 'CAPTURE_FULL'
GROUP BY order_type, order_id, pmt_method, first_date
