WITH calendar AS {{trading_days}},
series AS (
    SELECT symbol, exchange, asset_class, list(time) AS times FROM bar_history GROUP BY ALL
), missing AS (
    SELECT symbol, exchange, asset_class, time, time > list_max(times) AS ongoing,
           day_no - row_number() OVER (PARTITION BY symbol, exchange, asset_class ORDER BY time)
               AS run
    FROM series JOIN calendar USING (asset_class)
    WHERE time > list_min(times) AND NOT list_contains(times, time)
)
SELECT symbol, exchange, asset_class,
       min(time) AS gap_start, max(time) AS gap_end, count(*) AS missing_days, ongoing
FROM missing
GROUP BY symbol, exchange, asset_class, run, ongoing
