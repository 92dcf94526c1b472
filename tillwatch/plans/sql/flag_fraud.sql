SELECT token, gateway_succeeded, contains(lower(message), 'fraud') IS TRUE AS fraud_flag
FROM gateway_report
