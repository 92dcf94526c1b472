-- Order outcomes in each default period, with purchases seen only on the reported days.
SELECT period, funnel, order_id, pmt_method,
    bool_or(attempted) AS attempted, bool_or(success) AS success
FROM funnel_entries
JOIN default_periods ON first_date BETWEEN d_start AND d_end
WHERE NOT dated_only OR (seen_from = DATE '2024-03-01' AND txn_date <= DATE '2024-04-12')
GROUP BY ALL
