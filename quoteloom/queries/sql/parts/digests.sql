-- The top ten per day and category among the relation `input_bars`.
WITH bars AS (
    SELECT DISTINCT symbol, exchange, asset_class, time, open, close, volume,
           CASE WHEN isfinite(open) AND isfinite(close) AND open <> 0
                THEN (close - open) / open * 100 END AS pct_change
    FROM input_bars
), entries AS (
    SELECT 'gainer' AS category, pct_change AS score, * FROM bars WHERE pct_change > 0
    UNION ALL SELECT 'loser', -pct_change, * FROM bars WHERE pct_change < 0
    UNION ALL SELECT 'volume', CASE WHEN isfinite(volume) THEN volume END, * FROM bars
)
SELECT time, category,
       (row_number() OVER (
           PARTITION BY time, category
           ORDER BY score DESC NULLS LAST, symbol, exchange NULLS FIRST, asset_class
       ))::INT AS rank,
       symbol, exchange, asset_class, open, close, volume, pct_change
FROM entries
QUALIFY rank <= 10
