SELECT *,
    CASE
        WHEN delta_pp > -1 THEN 'green' WHEN delta_pp > -3 THEN 'yellow'
        WHEN delta_pp <= -3 THEN 'red' ELSE 'no_data'
    END AS status
FROM delta_vs_baseline
