SELECT first_date, funnel, attempts, successes, n0 AS baseline_attempts, s0 AS baseline_successes,
    CASE WHEN attempts > 0 AND n0 > 0 AND p > 0 AND p < 1
        THEN (successes / attempts - s0 / n0) / sqrt(p * (1 - p) * (1 / n0 + 1 / attempts))
    END AS z_score,
    (z_score < -1.96) IS TRUE AS significant_drop
FROM (SELECT *, (successes + s0) / nullif(attempts + n0, 0) AS p FROM rates_with_baseline)
WHERE metric = 'Overall'
