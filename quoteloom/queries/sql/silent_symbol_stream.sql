WITH pauses AS (
    SELECT symbol, received_at AS last_seen_at,
           lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at,
           (SELECT max(received_at) FROM tick_messages) AS newest
    FROM {{ticks}}
)
SELECT symbol, last_seen_at, resumed_at,
       (epoch_us(coalesce(resumed_at, newest)) - epoch_us(last_seen_at)) // 1000000
           AS silent_seconds
FROM pauses
WHERE coalesce(resumed_at, newest) > last_seen_at + INTERVAL 1800 SECOND
