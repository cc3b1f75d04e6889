WITH quotes AS (
    SELECT *, if(isfinite(volume) AND volume > 0, volume, 0) AS traded
    FROM price_snapshots WHERE time IS NOT NULL AND isfinite(price)
)
SELECT symbol, exchange, asset_class, time_bucket(INTERVAL 5 MINUTE, time) AS bar_start,
       first(price ORDER BY time, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY time, price) AS close, sum(traded) AS volume,
       sum(traded * price) / nullif(sum(traded), 0) AS vwap, count(*) AS snapshots
FROM quotes
GROUP BY ALL
