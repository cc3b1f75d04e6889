SELECT symbol, asset_class, event_time::DATE AS bar_date,
       first(price ORDER BY event_time, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, price) AS close, sum(volume) AS volume, count(*) AS ticks
FROM {{ticks}}
WHERE price IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 86400e6
GROUP BY ALL
