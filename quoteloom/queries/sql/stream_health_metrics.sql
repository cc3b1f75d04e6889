SELECT topic, date_trunc('minute', message.received_at) AS minute_start, count(*) AS messages,
       count(*) FILTER (body IS NULL) AS unreadable,
       count(body) FILTER (NOT is_quote) AS other_events,
       count(*) FILTER (is_quote AND message.symbol IS NULL) AS no_symbol,
       count(tick.symbol) AS ticks,
       count(tick.symbol) FILTER (price IS NULL) AS unpriced,
       count(tick.symbol) FILTER (event_time IS NULL) AS untimed,
       count(*) FILTER (tick.received_at > event_time + INTERVAL 600 SECOND) AS late
FROM {{envelopes}} AS message LEFT JOIN {{ticks}} AS tick USING (message_id)
GROUP BY ALL
