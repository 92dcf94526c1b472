SELECT funnel, order_id, first_date, bool_or(attempted) AS attempted, bool_or(success) AS success
FROM order_outcomes
GROUP BY ALL
