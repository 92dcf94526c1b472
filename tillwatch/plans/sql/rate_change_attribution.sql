WITH sides AS (
    SELECT first_date + age::INT AS first_date, age > 0 AS past, funnel, pmt_method, success
    FROM (SELECT *, unnest(range(8)) AS age FROM order_outcomes WHERE attempted)
), methods AS (
    SELECT first_date, funnel, pmt_method,
        count(*) FILTER (NOT past) AS n1, avg(success::INT) FILTER (NOT past) AS own1,
        count(*) FILTER (past) AS n0, avg(success::INT) FILTER (past) AS own0
    FROM sides
    WHERE first_date IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, coalesce(own1, own0) AS r1, coalesce(own0, own1) AS r0,
        n1 / nullif(sum(n1) OVER day, 0) AS w1, n0 / nullif(sum(n0) OVER day, 0) AS w0
    FROM methods
    WINDOW day AS (PARTITION BY first_date, funnel)
)
SELECT first_date, funnel, pmt_method,
    100 * (w1 - w0) * (r0 + r1) / 2 AS mix_pp, 100 * (r1 - r0) * (w0 + w1) / 2 AS rate_pp
FROM shares
WHERE w1 IS NOT NULL AND w0 IS NOT NULL
