SELECT token, gateway_succeeded, message, gateway_sub_type, gateway_order_type, loaded_at, origin
FROM (
    SELECT *, 'report' AS origin FROM gateway_report
    UNION ALL BY NAME
    SELECT *, 'export' AS origin FROM gateway_export_load JOIN gateway_export USING (line_id)
)
WHERE token IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY token
    ORDER BY loaded_at DESC, line_id DESC NULLS LAST, gateway_succeeded DESC NULLS LAST,
        message DESC NULLS LAST, gateway_sub_type DESC NULLS LAST,
        gateway_order_type DESC NULLS LAST
) = 1
