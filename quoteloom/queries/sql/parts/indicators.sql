-- Every row of the relation `input_bars` with its indicators, by the textbook recurrences.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *,
           dense_rank() OVER (ORDER BY symbol, exchange, asset_class) AS series_no,
           row_number() OVER series AS bar_no,
           lead(time) OVER series IS NULL AS is_latest,
           greatest(close - lag(close) OVER series, 0) AS gain,
           greatest(lag(close) OVER series - close, 0) AS loss
    FROM input_bars
    WINDOW series AS (PARTITION BY symbol, exchange, asset_class ORDER BY time)
), smoothed AS (
    SELECT series_no, bar_no, close AS ema12, close AS ema26, 0::DOUBLE AS ema9
    FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT bar.series_no, bar.bar_no,
           prior.ema12 + (bar.close - prior.ema12) * 2 / 13 AS fast,
           prior.ema26 + (bar.close - prior.ema26) * 2 / 27 AS slow,
           prior.ema9 + (fast - slow - prior.ema9) * 2 / 10
    FROM smoothed AS prior
    JOIN numbered AS bar ON bar.series_no = prior.series_no AND bar.bar_no = prior.bar_no + 1
)
SELECT *,
       CASE WHEN bar_no >= 20 THEN avg(close) OVER last20 END AS sma20,
       CASE WHEN bar_no >= 50 THEN avg(close) OVER last50 END AS sma50,
       CASE WHEN bar_no >= 200 THEN avg(close) OVER last200 END AS sma200,
       sma20 AS bb_mid,
       sma20 + 2 * stddev_pop(close) OVER last20 AS bb_upper,
       sma20 - 2 * stddev_pop(close) OVER last20 AS bb_lower,
       CASE WHEN bar_no < 14 THEN NULL
            WHEN sum(loss) OVER last14 = 0 THEN 100
            ELSE 100 * sum(gain) OVER last14 / sum(gain + loss) OVER last14 END AS rsi14,
       CASE WHEN bar_no >= 26 THEN ema12 - ema26 END AS macd,
       CASE WHEN bar_no >= 26 THEN ema9 END AS macd_signal,
       macd - macd_signal AS macd_hist
FROM numbered JOIN smoothed USING (series_no, bar_no)
WINDOW last14 AS (PARTITION BY series_no ORDER BY bar_no ROWS 13 PRECEDING),
       last20 AS (PARTITION BY series_no ORDER BY bar_no ROWS 19 PRECEDING),
       last50 AS (PARTITION BY series_no ORDER BY bar_no ROWS 49 PRECEDING),
       last200 AS (PARTITION BY series_no ORDER BY bar_no ROWS 199 PRECEDING)
