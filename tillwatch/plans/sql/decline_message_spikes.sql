WITH declines AS (
    SELECT token, loaded_at::DATE AS load_date,
        translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(lowered, '[0-9]+', '#', 'g') AS masked,
        trim(regexp_replace(masked, '[ \t\r\n]+', ' ', 'g'), ' ') AS pattern
    FROM gateway_report
    WHERE gateway_succeeded = 'False' AND token IS NOT NULL AND message IS NOT NULL
), daily AS (
    SELECT load_date, pattern, count(DISTINCT token) AS declines FROM declines GROUP BY ALL
)
SELECT d.*, coalesce(sum(b.declines), 0)::BIGINT AS baseline_declines
FROM daily d
LEFT JOIN daily b ON b.pattern = d.pattern AND d.load_date - b.load_date BETWEEN 1 AND 7
GROUP BY d.load_date, d.pattern, d.declines
HAVING d.declines >= 3 AND 7 * d.declines >= 3 * baseline_declines
