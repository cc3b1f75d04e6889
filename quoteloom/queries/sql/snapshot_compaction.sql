SELECT symbol, exchange, asset_class, time, price, volume, folder_date,
       min(stored_at) AS stored_at, count(*) AS copies
FROM price_snapshots
GROUP BY ALL
