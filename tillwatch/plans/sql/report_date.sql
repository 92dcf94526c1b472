SELECT as_of, as_of - 1 AS report_date, count(*) AS arrivals
FROM (
    SELECT timezone('Asia/Jerusalem', timezone('UTC', loaded_at))::DATE AS as_of
    FROM payment_transactions
)
GROUP BY as_of
