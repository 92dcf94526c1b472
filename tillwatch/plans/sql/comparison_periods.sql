WITH dates AS (
    SELECT DISTINCT txn_time::DATE AS report_date, date_trunc('month', txn_time)::DATE AS month
    FROM payment_transactions
    WHERE txn_time IS NOT NULL
)
SELECT report_date,
    unnest(['P1. Previous month', 'P2. MTD (excl yesterday)', 'P3. Last 7d', 'P4. Yesterday'])
        AS period,
    unnest([1, 2, 3, 4]) AS sort_order,
    unnest([(month - INTERVAL 1 MONTH)::DATE, month, report_date - 7, report_date]) AS d_start,
    unnest([month - 1, report_date - 1, report_date - 1, report_date]) AS d_end
FROM dates
