SELECT order_id, first_local_date, ship_attempt, ship_success, ship_fraud
FROM try_order_diagnosis
WHERE ship_attempt IS NOT NULL
