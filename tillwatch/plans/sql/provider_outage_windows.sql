WITH hourly AS (
    SELECT *, if(pmt_method = 'PayPal', 'PayPal', 'Gateway') AS provider,
        date_trunc('hour', txn_time) AS hour
    FROM payment_attempts
), bad AS (
    SELECT provider, hour, lag(hour) OVER (PARTITION BY provider ORDER BY hour) AS hour_before
    FROM hourly
    GROUP BY provider, hour
    HAVING count(DISTINCT order_id) >= 3
        AND 2 * count(DISTINCT order_id) FILTER (succeeded) < count(DISTINCT order_id)
), runs AS (
    SELECT provider, hour,
        max(hour) FILTER (hour_before IS DISTINCT FROM hour - INTERVAL 1 HOUR)
            OVER (PARTITION BY provider ORDER BY hour) AS start_time
    FROM bad
)
SELECT provider, start_time, max(hour) + INTERVAL 1 HOUR AS end_time, count(*) AS attempts,
    count(*) FILTER (succeeded) AS successes, count(DISTINCT order_id) AS order_count
FROM hourly
JOIN runs USING (provider, hour)
GROUP BY ALL
