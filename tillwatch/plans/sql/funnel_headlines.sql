SELECT *,
    funnel || ' - ' || format('{:,}', attempts) || ' attempts yesterday'
        || if(funnel = 'SUB', '  (first attempt only)', '') AS headline
FROM (
    SELECT report_date, unnest(['TRY Auth', 'TRY Shipping', 'BUY', 'SUB']) AS funnel,
        unnest([TryAuth_Total, TryShip_Total, Buy_Total, Sub_Total]) AS attempts
    FROM write_report_json
    WHERE Period = 'P4. Yesterday'
)
