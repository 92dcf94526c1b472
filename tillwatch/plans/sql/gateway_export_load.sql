WITH objects AS (
    SELECT line_id, raw_line::JSON AS line
    FROM gateway_export
    WHERE json_type(try_cast(raw_line AS JSON)) = 'OBJECT'
), fields AS (
    SELECT line_id,
        last(value ->> '$' ORDER BY id) FILTER (key = 'token') AS token,
        last(value ->> '$' ORDER BY id) FILTER (key = 'Succeeded') AS gateway_succeeded,
        last(value ->> '$' ORDER BY id) FILTER (key = 'Message') AS message,
        last(value ->> '$' ORDER BY id) FILTER (key = 'Metadata_sub_transaction_type')
            AS gateway_sub_type,
        last(value ->> '$' ORDER BY id) FILTER (key = 'Metadata_order_type') AS gateway_order_type
    FROM objects, json_each(line)
    GROUP BY line_id
    HAVING token <> ''
)
SELECT line_id, if(line IS NULL, 'malformed', if(token IS NULL, 'no_token', 'ok')) AS verdict,
    fields.* EXCLUDE (line_id)
FROM gateway_export
LEFT JOIN objects USING (line_id)
LEFT JOIN fields USING (line_id)
