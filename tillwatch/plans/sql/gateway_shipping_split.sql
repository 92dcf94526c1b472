SELECT period, sum(ship_attempt::INT)::BIGINT AS shipping_orders,
    sum(ship_success::INT)::BIGINT AS shipped,
    sum((ship_attempt AND ship_fraud AND NOT ship_success)::INT)::BIGINT AS fraud_failed,
    shipping_orders - shipped - fraud_failed AS payment_failed
FROM period_diagnoses
GROUP BY period
