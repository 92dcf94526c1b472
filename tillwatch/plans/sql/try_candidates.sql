SELECT * FROM scan_transactions WHERE txn_type IN (0, 7) AND amount > 0
