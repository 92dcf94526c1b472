SELECT period, sum(ao_attempt::INT)::BIGINT AS auth_orders,
    sum(ao_success::INT)::BIGINT AS passed_original,
    sum((ao_success OR am_success)::INT)::BIGINT AS passed_either
FROM period_diagnoses
GROUP BY period
