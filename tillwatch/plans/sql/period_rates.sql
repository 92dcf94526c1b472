-- The five measures of each funnel that has outcomes in a default period.
WITH flags AS (
    SELECT period, funnel, order_id, pmt_method, attempted, success FROM tag_periods
    UNION ALL
    SELECT period, funnel, order_id, 'any', bool_or(attempted),
        bool_or(attempted) AND bool_or(success)
    FROM tag_periods
    GROUP BY ALL
), rates AS (
    SELECT period, funnel, pmt_method, count(*) FILTER (attempted) AS n,
        count(*) FILTER (success) AS s,
        (20000 * s + n) // nullif(2 * n, 0) / 100 AS rate
    FROM flags
    GROUP BY period, funnel, pmt_method
)
SELECT period, funnel,
    max(n) FILTER (pmt_method = 'any') AS Total,
    max(rate) FILTER (pmt_method = 'any') AS Overall,
    max(rate) FILTER (pmt_method = 'Credit Card') AS CC,
    max(rate) FILTER (pmt_method = 'Apple Pay') AS AP,
    max(rate) FILTER (pmt_method = 'PayPal') AS PP
FROM rates
GROUP BY ALL
