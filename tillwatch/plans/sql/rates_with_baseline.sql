-- Daily rates with the sums of the seven days before.
SELECT d.*, coalesce(sum(b.attempts), 0)::BIGINT AS n0, coalesce(sum(b.successes), 0)::BIGINT AS s0
FROM daily_funnel_rates d
LEFT JOIN daily_funnel_rates b
    ON (b.funnel, b.metric) = (d.funnel, d.metric) AND d.first_date - b.first_date BETWEEN 1 AND 7
GROUP BY ALL
