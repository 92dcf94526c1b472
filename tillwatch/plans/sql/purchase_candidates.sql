SELECT * FROM try_candidates
WHERE txn_type = 0 AND txn_time::DATE BETWEEN DATE '2024-03-01' AND DATE '2024-04-12'
