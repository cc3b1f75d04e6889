-- One bar per day and series from the relation `input_snapshots`, before validation.
SELECT folder_date, symbol, exchange, asset_class,
       date_trunc('day', min(time))::TIMESTAMP AS time,
       first(price ORDER BY time, price) AS open,
       max(price) AS high,
       min(price) AS low,
       last(price ORDER BY time, price) AS close,
       sum(volume) FILTER (isfinite(volume)) AS volume
FROM input_snapshots
WHERE time IS NOT NULL AND isfinite(price)
GROUP BY folder_date, symbol, exchange, asset_class
