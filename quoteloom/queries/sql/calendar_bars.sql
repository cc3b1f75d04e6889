WITH bars AS (
    SELECT *, unnest(['week', 'month']) AS period
    FROM {{priced_bars}}
    WHERE isfinite(high) AND isfinite(low) AND isfinite(volume) AND volume >= 0
      AND open BETWEEN low AND high AND close BETWEEN low AND high
)
SELECT symbol, exchange, asset_class, period, date_trunc(period, time)::DATE AS period_start,
       arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, time) AS close, sum(volume) AS volume,
       (arg_max(close, time) - arg_min(open, time)) / nullif(arg_min(open, time), 0) * 100
           AS pct_change,
       count(*) AS bars
FROM bars
GROUP BY ALL
