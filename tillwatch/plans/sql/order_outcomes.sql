SELECT funnel, order_id, pmt_method, first_date,
    bool_or(attempted) AS attempted, bool_or(success) AS success
FROM funnel_entries
WHERE seen_from IS NULL AND dated_only IS NOT TRUE
GROUP BY ALL
