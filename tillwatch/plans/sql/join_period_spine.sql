SELECT *, (
    SELECT nullif(count(*), 0) FROM try_candidates
    WHERE txn_type = 7 AND txn_time::DATE BETWEEN d_start AND d_end
) AS auths
FROM comparison_periods
