WITH first_auths AS (
    SELECT order_id,
        min(txn_time)::DATE AS auth_date FROM try_history WHERE txn_type = 7 GROUP BY ALL
), outcomes AS (
    SELECT report_date, period, funnel, e.order_id, pmt_method,
        bool_or(attempted) AS attempted, bool_or(success) AS success
    FROM funnel_entries e
    LEFT JOIN first_auths f ON e.order_id IS NOT DISTINCT FROM f.order_id
    JOIN comparison_periods ON first_date BETWEEN d_start AND d_end
    WHERE txn_date <= report_date AND if(
        funnel LIKE 'Try%',
        dated_only AND auth_date <= report_date,
        seen_from = date_trunc('month', report_date) - INTERVAL 1 MONTH
    )
    GROUP BY ALL
), flags AS (
    SELECT * FROM outcomes
    UNION ALL
    SELECT report_date, period, funnel, order_id, 'any',
        bool_or(attempted), bool_or(attempted) AND bool_or(success)
    FROM outcomes
    GROUP BY ALL
), rates AS (
    SELECT report_date, period, funnel, pmt_method,
        count(*) FILTER (attempted) AS n, count(*) FILTER (success) AS s,
        (20000 * s + n) // nullif(2 * n, 0) / 100 AS rate
    FROM flags
    GROUP BY report_date, period, funnel, pmt_method
), measures AS (
    SELECT report_date, period AS Period, funnel,
        max(n) FILTER (pmt_method = 'any') AS Total,
        max(rate) FILTER (pmt_method = 'any') AS Overall,
        max(rate) FILTER (pmt_method = 'Credit Card') AS CC,
        max(rate) FILTER (pmt_method = 'Apple Pay') AS AP,
        max(rate) FILTER (pmt_method = 'PayPal') AS PP
    FROM comparison_periods
    LEFT JOIN rates USING (report_date, period)
    GROUP BY ALL
)
PIVOT measures ON funnel IN ('TryAuth', 'TryShip', 'Buy', 'Sub')
USING max(Total) AS Total, max(Overall) AS Overall, max(CC) AS CC, max(AP) AS AP, max(PP) AS PP
GROUP BY report_date, Period
