-- Five-minute windows, one starting each minute, over the relation `input_prices`.
WITH placed AS (
    SELECT symbol, price,
           date_trunc('minute', moment) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM input_prices
    WHERE price IS NOT NULL
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS price_count, avg(price) AS mean_price,
       min(price) AS low, max(price) AS high, stddev_pop(price) AS std_dev
FROM placed
GROUP BY symbol, window_start
