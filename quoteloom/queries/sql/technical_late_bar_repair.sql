WITH bars AS (
    SELECT *, written_at <= {{last_bar_day}} - INTERVAL 7 DAY AS early FROM {{indicator_history}}
), split AS (
    SELECT *,
           max(time) FILTER (early) OVER series AS last_early,
           min(time) FILTER (NOT early) OVER series AS first_later
    FROM bars
    WINDOW series AS (PARTITION BY symbol, exchange, asset_class)
)
SELECT symbol, exchange, asset_class,
       CASE WHEN last_early IS NULL THEN 'new' WHEN first_later IS NULL THEN 'unchanged'
            WHEN first_later < last_early THEN 'repaired' ELSE 'appended' END AS mode,
       bar_no AS bar_count, time, close,
       sma20, sma50, sma200, bb_mid, bb_upper, bb_lower, rsi14, macd, macd_signal, macd_hist
FROM split
WHERE is_latest
