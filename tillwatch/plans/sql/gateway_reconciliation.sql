WITH logged AS (
    SELECT token, count(*) AS txn_count, list(is_successful) AS outcomes
    FROM payment_transactions
    GROUP BY token
), answered AS (
    SELECT token, count(*) AS response_count,
        list(DISTINCT gateway_succeeded) FILTER (gateway_succeeded IN ('True', 'False')) AS verdicts
    FROM gateway_report
    GROUP BY token
)
SELECT token,
    CASE
        WHEN a.response_count IS NULL THEN 'missing_response'
        WHEN l.txn_count IS NULL THEN 'missing_transaction'
        WHEN len(verdicts) = 2 THEN 'conflicting_responses'
        WHEN verdicts IS NULL THEN 'no_verdict'
        WHEN list_contains(outcomes, verdicts[1] = 'False') THEN 'outcome_mismatch'
        WHEN l.txn_count > 1 THEN 'shared_token'
        WHEN a.response_count > 1 THEN 'repeated_response'
    END AS finding,
    coalesce(l.txn_count, 0) AS txn_count, coalesce(a.response_count, 0) AS response_count
FROM logged l
FULL JOIN answered a USING (token)
WHERE token IS NOT NULL AND finding IS NOT NULL
