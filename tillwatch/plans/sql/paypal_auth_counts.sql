SELECT period, sum(pp_auth_attempt::INT)::BIGINT AS pp_auth_orders,
    sum(pp_auth_success::INT)::BIGINT AS pp_authorized
FROM period_diagnoses
GROUP BY period
