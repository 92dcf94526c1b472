WITH kinds AS (
    SELECT *, succeeded IS TRUE AS paid,
        stage IN ('AUTH_ORIGINAL', 'AUTH_MODIFIED') AS authorizing,
        pmt_method <> 'PayPal' AND txn_type = 7 AND authorizing AS gateway_auth,
        pmt_method <> 'PayPal' AND stage = 'CAPTURE_SHIPPING' AS gateway_shipping,
        pmt_method = 'PayPal' AND txn_type = 7 AS paypal_auth,
        pmt_method = 'PayPal' AND txn_type = 0 AS paypal_receipt,
        stage = 'CAPTURE_SHIPPING' OR is_followup AS ships
    FROM try_transactions
)
SELECT order_id, first_local_date,
    bool_or(stage = 'AUTH_ORIGINAL') FILTER (gateway_auth) AS ao_attempt,
    bool_or(stage = 'AUTH_ORIGINAL' AND paid) FILTER (gateway_auth) AS ao_success,
    bool_or(stage = 'AUTH_MODIFIED' AND paid) FILTER (gateway_auth) AS am_success,
    bool_or(pmt_method = 'Apple Pay' OR paid OR NOT fraud_flag) FILTER (gateway_shipping)
        AS ship_attempt,
    bool_or(paid) FILTER (gateway_shipping) AS ship_success,
    bool_or(succeeded IS FALSE AND fraud_flag) FILTER (gateway_shipping) AS ship_fraud,
    bool_or(authorizing) FILTER (paypal_auth) AS pp_auth_attempt,
    bool_or(authorizing AND paid) FILTER (paypal_auth) AS pp_auth_success,
    bool_or(ships) FILTER (paypal_receipt) AS pp_ship_attempt,
    bool_or(ships AND paid) FILTER (paypal_receipt) AS pp_ship_success
FROM kinds
GROUP BY ALL
