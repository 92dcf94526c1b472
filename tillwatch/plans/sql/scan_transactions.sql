SELECT * EXCLUDE (loaded_at) FROM payment_transactions
