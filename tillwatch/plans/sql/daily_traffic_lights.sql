SELECT first_date, funnel, metric, attempts, rate,
    (20000 * s0 + n0) // nullif(2 * n0, 0) / 100 AS baseline,
    round(rate - baseline, 2) AS delta_pp,
    CASE
        WHEN delta_pp > -1 THEN 'green' WHEN delta_pp > -3 THEN 'yellow'
        WHEN delta_pp <= -3 THEN 'red' ELSE 'no_data'
    END AS status,
    CASE
        WHEN metric <> 'Overall' THEN NULL
        WHEN delta_pp >= -0.5 THEN 'green' WHEN delta_pp < -0.5 THEN 'red' ELSE 'no_data'
    END AS trend
FROM rates_with_baseline
