SELECT * EXCLUDE (loaded_at) FROM gateway_report
