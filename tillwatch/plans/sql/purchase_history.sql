-- Staged purchases, once over all history (seen_from is null) and once for each of the two
-- month starts from which a report can see them.
WITH views AS (
    SELECT *, unnest([
        NULL,
        date_trunc('month', txn_time)::DATE,
        (date_trunc('month', txn_time) - INTERVAL 1 MONTH)::DATE
    ]) AS seen_from
    FROM typed_receipts
    WHERE order_type IN ('BUY', 'SUB')
), facts AS (
    SELECT *,
        min(txn_time) OVER (PARTITION BY order_id, seen_from) AS began,
        max(amount) FILTER (succeeded) OVER (
            PARTITION BY order_id, seen_from ORDER BY txn_time, txn_id
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS prior_max_paid
    FROM views
)
SELECT *,
    date_sub('minute', began, txn_time) AS minutes_since_first,
    coalesce(gateway_sub_type, 'CAPTURE_FULL') AS label,
    if(
        label = 'CAPTURE_FULL'
            AND if(pmt_method = 'PayPal', minutes_since_first >= 21, amount > prior_max_paid),
        'CAPTURE_POST_PURCHASE', label
    ) AS stage,
    began::DATE AS first_date
FROM facts
