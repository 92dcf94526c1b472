-- Every object of a readable report that has a period, typed.
WITH objects AS (
    SELECT run_id, unnest(objects) AS object, unnest(range(len(objects)))::INT AS position
    FROM readable_reports
), by_funnel AS (
    SELECT run_id, position, object ->> 'Period' AS Period, object,
        unnest(['TryAuth', 'TryShip', 'Buy', 'Sub']) AS funnel
    FROM objects
    WHERE json_type(object -> 'Period') = 'VARCHAR'
), typed AS (
    SELECT run_id, position, Period, funnel,
        try_cast(regexp_extract((object -> (funnel || '_Total'))::VARCHAR, '^-?\d+$') AS BIGINT)
            AS total,
        [
            try_cast((object -> (funnel || suffix))::VARCHAR AS DOUBLE)
            FOR suffix IN ['_Overall', '_CC', '_AP', '_PP']
        ] AS rates
    FROM by_funnel
)
PIVOT typed ON funnel IN ('TryAuth', 'TryShip', 'Buy', 'Sub')
USING max(total) AS Total, max(rates[1]) AS Overall,
    max(rates[2]) AS CC, max(rates[3]) AS AP, max(rates[4]) AS PP
GROUP BY run_id, position, Period
