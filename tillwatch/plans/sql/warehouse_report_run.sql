WITH daily AS (
    SELECT Period, COLUMNS(* EXCLUDE Period)::DOUBLE FROM daily_funnel_report
), deep AS (
    SELECT Period, COLUMNS(* EXCLUDE Period)::DOUBLE FROM try_deep_dive
), cells AS (
    SELECT 'daily' AS report, *
    FROM daily UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE Period)))
    UNION ALL
    SELECT 'deep_dive', *
    FROM deep UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE Period)))
)
SELECT report, measure,
    max(value) FILTER (Period LIKE 'P4%') AS yesterday,
    max(value) FILTER (Period LIKE 'P3%') AS last_7d,
    max(value) FILTER (Period LIKE 'P2%') AS mtd,
    max(value) FILTER (Period LIKE 'P1%') AS prev_month
FROM cells
GROUP BY report, measure
