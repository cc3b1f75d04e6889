SELECT symbol, exchange, asset_class, time, volume,
       avg(volume) OVER earlier AS usual_volume,
       volume / nullif(usual_volume, 0) AS volume_ratio,
       CASE WHEN isfinite(open) AND isfinite(close) AND open <> 0
            THEN (close - open) / open * 100 END AS pct_change
FROM (SELECT DISTINCT * FROM bar_history WHERE isfinite(volume) AND volume >= 0)
WINDOW earlier AS (
    PARTITION BY symbol, exchange, asset_class ORDER BY time
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 20 AND volume_ratio >= 3 - 1e-9
