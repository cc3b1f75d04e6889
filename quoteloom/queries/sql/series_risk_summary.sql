SELECT symbol, exchange, asset_class, count(*) AS bars,
       (arg_max(close, time) - arg_min(close, time)) / arg_min(close, time) * 100
           AS total_return_pct,
       stddev_pop(log_return) AS volatility,
       max(drawdown) AS max_drawdown_pct,
       first(time ORDER BY drawdown DESC, time) AS trough_time
FROM (SELECT *, (peak - close) / peak * 100 AS drawdown FROM {{log_returns}})
GROUP BY ALL
