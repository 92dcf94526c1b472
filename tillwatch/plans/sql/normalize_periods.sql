SELECT run_id,
    CASE o.Period
        WHEN 'P1. Previous month' THEN 'Prev month' WHEN 'P2. MTD (excl yesterday)' THEN 'MTD'
        WHEN 'P3. Last 7d' THEN 'Last 7d' WHEN 'P4. Yesterday' THEN 'Yesterday'
        ELSE o.Period
    END AS period,
    max(position) AS position
FROM read_report_json o
GROUP BY 1, 2
