-- The periods of a run on the default date, 2024-04-13.
SELECT * FROM (VALUES
    ('P1. Previous month', DATE '2024-03-01', DATE '2024-03-31'),
    ('P2. MTD (excl yesterday)', DATE '2024-04-01', DATE '2024-04-11'),
    ('P3. Last 7d', DATE '2024-04-05', DATE '2024-04-11'),
    ('P4. Yesterday', DATE '2024-04-12', DATE '2024-04-12')
) AS calendar(period, d_start, d_end)
