WITH rates AS (
    SELECT period, measure, sum(tried::INT)::BIGINT AS n, count(*) FILTER (hit) AS s,
        (20000 * s + n) // nullif(2 * n, 0) / 100 AS rate
    FROM deep_dive_shares
    JOIN default_periods ON first_local_date BETWEEN d_start AND d_end
    GROUP BY period, measure
), wide AS (
    SELECT period, map(list(measure), list(n)) AS orders, map(list(measure), list(rate)) AS rate
    FROM rates
    GROUP BY period
)
SELECT replace(period, 'Last 7d', '7d ended before yesterday') AS Period,
    orders['SPL_AO_Rate_Pct'] AS SPL_Auth_Orders,
    rate['SPL_AO_Rate_Pct'] AS SPL_AO_Rate_Pct,
    rate['SPL_Combined_Auth_Rate_Pct'] AS SPL_Combined_Auth_Rate_Pct,
    orders['SPL_Shipping_Success_Pct'] AS SPL_Shipping_Orders,
    rate['SPL_Shipping_Success_Pct'] AS SPL_Shipping_Success_Pct,
    rate['SPL_Shipping_Fraud_Fail_Pct'] AS SPL_Shipping_Fraud_Fail_Pct,
    rate['SPL_Shipping_Payment_Fail_Pct'] AS SPL_Shipping_Payment_Fail_Pct,
    orders['PP_Auth_Rate_Pct'] AS PP_Auth_Orders,
    rate['PP_Auth_Rate_Pct'] AS PP_Auth_Rate_Pct,
    orders['PP_Shipping_Success_Pct'] AS PP_Shipping_Orders,
    rate['PP_Shipping_Success_Pct'] AS PP_Shipping_Success_Pct
FROM default_periods
LEFT JOIN wide USING (period)
