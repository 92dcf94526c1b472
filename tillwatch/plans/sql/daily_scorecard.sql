WITH cells AS (
    SELECT ['Prev month', 'MTD', 'Last 7d', 'Yesterday'][r.Period[2]::INT] AS period,
        unnest(['TRY Auth', 'TRY Shipping', 'BUY', 'SUB']) AS funnel,
        unnest([
            [TryAuth_Overall, TryAuth_CC, TryAuth_AP, TryAuth_PP],
            [TryShip_Overall, TryShip_CC, TryShip_AP, TryShip_PP],
            [Buy_Overall, Buy_CC, Buy_AP, Buy_PP],
            [Sub_Overall, Sub_CC, Sub_AP, Sub_PP]
        ]) AS rates
    FROM daily_funnel_report r
), grades AS (
    SELECT funnel, y.period,
        [round(y.rates[i] - w.rates[i], 2) + 0 FOR i IN [1, 2, 3, 4]] AS deltas,
        [
            if(d IS NULL, 'no_data', if(d > -1, 'green', if(d > -3, 'yellow', 'red')))
            FOR d IN deltas
        ] AS lights
    FROM cells y JOIN cells w USING (funnel)
    WHERE y.period = 'Yesterday' AND w.period = 'Last 7d'
)
SELECT DATE '2024-04-12' AS report_date, funnel, period,
    printf('%.1f%%', rates[1]) AS overall, printf('%.1f%%', rates[2]) AS cc,
    printf('%.1f%%', rates[3]) AS ap, printf('%.1f%%', rates[4]) AS pp,
    lights[1] AS overall_status, lights[2] AS cc_status,
    lights[3] AS ap_status, lights[4] AS pp_status,
    printf('%+.1fpp', deltas[1]) AS delta_text,
    CASE WHEN deltas[1] >= -0.5 THEN 'green' WHEN deltas[1] < -0.5 THEN 'red' ELSE lights[1] END
        AS trend
FROM cells
LEFT JOIN grades USING (funnel, period)
