SELECT period, sum(pp_ship_attempt::INT)::BIGINT AS pp_shipping_orders,
    sum(pp_ship_success::INT)::BIGINT AS pp_shipped
FROM period_diagnoses
GROUP BY period
