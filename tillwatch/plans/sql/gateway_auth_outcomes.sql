SELECT order_id, first_local_date, ao_attempt, ao_success, am_success
FROM try_order_diagnosis
WHERE ao_attempt IS NOT NULL
