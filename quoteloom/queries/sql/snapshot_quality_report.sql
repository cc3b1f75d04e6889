SELECT folder_date, asset_class, exchange, count(*) AS snapshots,
       count(*) FILTER (time IS NULL) AS no_time,
       count(*) FILTER (isfinite(price) IS NOT TRUE) AS bad_price,
       count(*) FILTER (price = 0) AS zero_price,
       count(*) FILTER (isfinite(volume) IS NOT TRUE OR volume < 0) AS bad_volume,
       count(*) FILTER (stored_at > time + INTERVAL 1 HOUR) AS late,
       count(*) - count(DISTINCT (symbol, time, price, volume)) AS repeats
FROM price_snapshots
GROUP BY ALL
