SELECT txn_time::DATE AS txn_date, pmt_method, count(DISTINCT txn_id) AS attempts,
    count(DISTINCT txn_id) FILTER (loaded_at IS NOT NULL) AS answered,
    count(DISTINCT txn_id) FILTER (gateway_succeeded IN ('True', 'False')) AS with_verdict,
    count(DISTINCT txn_id) FILTER (gateway_sub_type IS NOT NULL) AS with_stage,
    count(DISTINCT txn_id) FILTER (gateway_order_type IS NOT NULL) AS with_order_type
FROM payment_attempts
LEFT JOIN gateway_report USING (token)
GROUP BY ALL
