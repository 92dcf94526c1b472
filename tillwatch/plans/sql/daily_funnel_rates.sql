WITH flags AS (
    SELECT first_date, funnel, 'Overall' AS metric, true AS counts, attempted,
        attempted AND success AS success
    FROM collapse_methods
    UNION ALL
    SELECT first_date, funnel, unnest(['CC', 'AP', 'PP']),
        pmt_method = unnest(['Credit Card', 'Apple Pay', 'PayPal']), attempted, success
    FROM order_outcomes
)
SELECT first_date, funnel, metric,
    count(*) FILTER (counts AND attempted) AS attempts,
    count(*) FILTER (counts AND success) AS successes,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM flags
WHERE first_date IS NOT NULL
GROUP BY first_date, funnel, metric
