WITH RECURSIVE moves AS MATERIALIZED (
    SELECT symbol, exchange, asset_class, time,
           dense_rank() OVER (ORDER BY symbol, exchange, asset_class) AS series_no,
           row_number() OVER series AS bar_no,
           lag(close) OVER series AS previous,
           greatest(close - previous, 0) AS gain,
           greatest(previous - close, 0) AS loss,
           greatest(high - low, abs(high - previous), abs(low - previous)) AS true_range
    FROM {{priced_bars}}
    WHERE isfinite(high) AND isfinite(low) AND high >= low
    WINDOW series AS (PARTITION BY symbol, exchange, asset_class ORDER BY time)
), smoothed AS (
    SELECT series_no, 15::BIGINT AS bar_no,
           avg(gain) AS gains, avg(loss) AS losses, avg(true_range) AS atr14
    FROM moves WHERE moves.bar_no BETWEEN 2 AND 15 GROUP BY series_no
    UNION ALL
    SELECT moves.series_no, moves.bar_no,
           (13 * gains + gain) / 14, (13 * losses + loss) / 14, (13 * atr14 + true_range) / 14
    FROM smoothed
    JOIN moves ON moves.series_no = smoothed.series_no AND moves.bar_no = smoothed.bar_no + 1
)
SELECT symbol, exchange, asset_class, time,
       if(losses = 0, 100, 100 * gains / (gains + losses)) AS wilder_rsi14, atr14
FROM moves LEFT JOIN smoothed USING (series_no, bar_no)
