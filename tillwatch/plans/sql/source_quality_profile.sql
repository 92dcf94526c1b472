WITH cells AS (
    SELECT 'payment_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payment_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gateway_report', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM gateway_report)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'recurring_orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM recurring_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, max(alike) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS alike FROM cells)
GROUP BY ALL
