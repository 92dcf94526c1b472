WITH declined AS (
    SELECT arg_min(pmt_method, step) AS pmt_method,
        arg_min(amount, step)::DECIMAL(28, 2) AS asked,
        (arg_min(amount, step) FILTER (stage = 'AUTH_MODIFIED'))::DECIMAL(28, 2) AS lowered,
        bool_or(succeeded) FILTER (stage = 'AUTH_MODIFIED') AS recovered
    FROM try_history
    WHERE txn_type = 7 AND order_id IS NOT NULL
    GROUP BY order_id
    HAVING NOT bool_or(succeeded) FILTER (stage = 'AUTH_ORIGINAL')
)
SELECT pmt_method,
    CASE
        WHEN lowered IS NULL THEN 'none' WHEN 4 * lowered <= asked THEN 'to_25'
        WHEN 2 * lowered <= asked THEN 'to_50' WHEN 4 * lowered <= 3 * asked THEN 'to_75'
        ELSE 'above_75'
    END AS band,
    count(*) AS declined_orders, count(*) FILTER (recovered) AS recovered_orders,
    (20000 * recovered_orders + declined_orders) // nullif(2 * declined_orders, 0) / 100
        AS recovery_rate
FROM declined
GROUP BY 1, 2
