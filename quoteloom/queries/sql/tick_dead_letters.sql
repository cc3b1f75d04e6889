SELECT message_id, topic, received_at, value,
       CASE WHEN value IS NULL OR value = '' THEN 'empty'
            WHEN body IS NULL THEN 'malformed'
            WHEN is_quote AND symbol IS NULL THEN 'no_symbol'
            WHEN is_quote AND text IS NOT NULL AND number IS NULL THEN 'bad_price' END AS reason
FROM {{envelopes}}
LEFT JOIN (FROM {{payload_values}} WHERE field = 'price') USING (message_id)
WHERE reason IS NOT NULL
