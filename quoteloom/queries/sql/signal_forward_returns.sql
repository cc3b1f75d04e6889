WITH outcomes AS (
    SELECT *, lead(close, horizon) OVER (
               PARTITION BY symbol, exchange, asset_class, horizon ORDER BY time
           ) AS later_close
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM {{priced_bars}})
)
SELECT bar.asset_class, signal, turned_on, horizon, count(*) AS events,
       avg((later_close - bar.close) / bar.close * 100) AS mean_return_pct,
       avg((later_close > bar.close)::DOUBLE) AS share_up
FROM {{indicator_signals}} AS switch JOIN outcomes AS bar
  ON bar.symbol = switch.symbol AND bar.exchange IS NOT DISTINCT FROM switch.exchange
 AND bar.asset_class = switch.asset_class AND bar.time = switch.time
WHERE bar.close > 0 AND later_close IS NOT NULL
GROUP BY ALL
