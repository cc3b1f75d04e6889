WITH input_snapshots AS (SELECT * FROM price_snapshots),
store AS (
    SELECT DISTINCT * EXCLUDE (written_at) FROM bar_history
    WHERE time::DATE NOT IN (SELECT folder_date FROM price_snapshots)
    UNION ALL BY NAME
    SELECT * EXCLUDE (folder_date, time), folder_date::TIMESTAMP AS time
    FROM {{candidate_bars}} WHERE volume >= 0
), digest AS (
    WITH input_bars AS (FROM store WHERE time = (SELECT max(folder_date) FROM price_snapshots))
    SELECT * EXCLUDE (time) FROM {{digests}}
), latest AS (
    WITH input_bars AS (FROM store WHERE isfinite(close))
    SELECT * FROM {{indicators}} WHERE is_latest
)
SELECT digest.*, sma20, sma50, sma200, rsi14, macd_hist
FROM digest LEFT JOIN latest
  ON digest.symbol = latest.symbol AND digest.asset_class = latest.asset_class
 AND digest.exchange IS NOT DISTINCT FROM latest.exchange
