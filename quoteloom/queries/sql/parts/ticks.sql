-- The price snapshots with a symbol, parsed.
WITH payloads AS (
    SELECT message_id,
           max(number) FILTER (field = 'price') AS price,
           max(number) FILTER (field = 'pct_change') AS pct_change,
           max(number) FILTER (field = 'volume') AS volume
    FROM {{payload_values}}
    GROUP BY message_id
), quotes AS (
    SELECT *,
           regexp_extract(
               sent_at,
               '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$',
               ['clock', 'sign', 'hh', 'mm']
           ) AS iso
    FROM {{envelopes}}
    WHERE is_quote AND symbol IS NOT NULL
)
SELECT message_id, received_at, symbol, source,
       CASE WHEN starts_with(source, 'vnstock') THEN 'stock'
            WHEN starts_with(source, 'ccxt') THEN 'crypto' ELSE 'unknown' END AS asset_class,
       try_cast(iso.clock AS TIMESTAMP)
           - to_hours(coalesce(try_cast(iso.sign || iso.hh AS INT), 0))
           - to_minutes(coalesce(try_cast(iso.sign || iso.mm AS INT), 0)) AS event_time,
       price, pct_change, volume, sent_at, value
FROM quotes LEFT JOIN payloads USING (message_id)
