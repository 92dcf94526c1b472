-- Staged rows of TRY orders, once for the whole log and once for its dated rows only.
WITH numbered AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY order_id ORDER BY txn_time NULLS FIRST, txn_id) AS step,
        unnest(if(txn_time IS NULL, [false], [false, true])) AS dated_only
    FROM classified_transactions
    WHERE amount > 0 AND txn_type IN (0, 7)
), facts AS (
    SELECT order_id, dated_only,
        min(txn_time) AS began,
        arg_min(amount, step) FILTER (txn_type = 7) AS first_auth_amount,
        min(step) FILTER (txn_type = 7 AND succeeded IS FALSE) AS first_decline,
        max(txn_time) FILTER (txn_type = 0 AND amount > 10) AS last_large
    FROM numbered
    GROUP BY order_id, dated_only
    HAVING bool_or(txn_type = 7)
)
SELECT n.*, first_auth_amount,
    (first_decline < step) IS TRUE AS prior_failed_auth,
    coalesce(
        gateway_sub_type,
        if(txn_type = 7, 'AUTH_ORIGINAL', if(amount < 10, 'CAPTURE_SHIPPING', 'CAPTURE_FOLLOW_UP'))
    ) AS label,
    if(
        label = 'AUTH_ORIGINAL' AND txn_type = 7 AND pmt_method = 'PayPal'
            AND prior_failed_auth AND amount < first_auth_amount,
        'AUTH_MODIFIED', label
    ) AS stage,
    (pmt_method = 'PayPal' AND txn_type = 0 AND amount > 10 AND txn_time = last_large) IS TRUE
        AS is_followup,
    began::DATE AS first_date,
    timezone('Asia/Jerusalem', timezone('UTC', began))::DATE AS first_local_date
FROM numbered n
JOIN facts f ON n.order_id IS NOT DISTINCT FROM f.order_id AND n.dated_only = f.dated_only
