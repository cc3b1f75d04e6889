WITH quotes AS (
    SELECT *, if(isfinite(volume) AND volume > 0, volume, 0) AS traded,
           count(*) OVER venue AS venue_quotes,
           first_value(price) OVER (venue ORDER BY time DESC, price DESC) AS venue_close
    FROM price_snapshots
    WHERE exchange IS NOT NULL AND time IS NOT NULL AND isfinite(price) AND price > 0
    WINDOW venue AS (PARTITION BY symbol, asset_class, folder_date, exchange)
)
SELECT symbol, asset_class, folder_date, count(DISTINCT exchange) AS exchanges,
       first(exchange ORDER BY venue_quotes DESC, exchange) AS lead_exchange,
       last(price ORDER BY time, price) AS close, sum(traded) AS volume,
       sum(traded * price) / nullif(sum(traded), 0) AS vwap,
       (max(venue_close) - min(venue_close)) / min(venue_close) * 100 AS spread_pct
FROM quotes
GROUP BY ALL
