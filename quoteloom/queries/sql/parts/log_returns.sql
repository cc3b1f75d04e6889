-- The bars with a positive close and their return over the one before.
SELECT symbol, exchange, asset_class, time, close,
       ln(close / lag(close) OVER series) AS log_return,
       max(close) OVER series AS peak
FROM {{priced_bars}}
WHERE close > 0
WINDOW series AS (PARTITION BY symbol, exchange, asset_class ORDER BY time)
