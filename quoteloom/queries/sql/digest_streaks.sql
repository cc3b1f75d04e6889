WITH input_bars AS (SELECT * FROM bar_history),
listed AS (
    SELECT *, day_no - row_number() OVER (
               PARTITION BY symbol, exchange, asset_class, category ORDER BY time
           ) AS run
    FROM {{digests}} JOIN {{trading_days}} USING (asset_class, time)
)
SELECT symbol, exchange, asset_class, category, min(time) AS first_day, max(time) AS last_day,
       count(*) AS streak_days, min(rank) AS best_rank
FROM listed
GROUP BY symbol, exchange, asset_class, category, run
HAVING count(*) >= 2
