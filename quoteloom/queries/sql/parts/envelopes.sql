-- Every message with its JSON object, if it is one, and the fields of the right type.
WITH bodies AS (
    SELECT *,
           CASE WHEN json_valid(value)
                THEN CASE WHEN json_type(value::JSON) = 'OBJECT' THEN value::JSON END END AS body
    FROM tick_messages
)
SELECT *,
       coalesce((body ->> 'event_type') = 'price.snapshot', false) AS is_quote,
       CASE WHEN json_type(body, 'symbol') = 'VARCHAR' THEN body ->> 'symbol' END AS symbol,
       CASE WHEN json_type(body, 'source') = 'VARCHAR' THEN body ->> 'source' ELSE '' END AS source,
       CASE WHEN json_type(body, 'timestamp') = 'VARCHAR' THEN body ->> 'timestamp' END AS sent_at,
       CASE WHEN json_type(body, 'payload') = 'OBJECT' THEN body -> 'payload' END AS payload
FROM bodies
