WITH measures AS (
    SELECT period AS Period, funnel, Total, Overall, CC, AP, PP
    FROM default_periods
    LEFT JOIN period_rates USING (period)
)
PIVOT measures ON funnel IN ('TryAuth', 'TryShip', 'Buy', 'Sub')
USING max(Total) AS Total, max(Overall) AS Overall, max(CC) AS CC, max(AP) AS AP, max(PP) AS PP
GROUP BY Period
