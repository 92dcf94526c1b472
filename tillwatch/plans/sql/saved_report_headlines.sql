SELECT *,
    funnel || ' - ' || format('{:,}', attempts) || ' attempts yesterday'
        || if(funnel = 'SUB', '  (first attempt only)', '') AS headline
FROM (
    SELECT run_id, unnest(['TRY Auth', 'TRY Shipping', 'BUY', 'SUB']) AS funnel,
        unnest([TryAuth_Total, TryShip_Total, Buy_Total, Sub_Total]) AS attempts
    FROM saved_report_rows JOIN saved_report_validation USING (run_id)
    WHERE verdict = 'ok' AND period = 'Yesterday'
)
