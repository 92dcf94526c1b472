SELECT * FROM scan_transactions WHERE txn_time::DATE < DATE '2024-04-13'
