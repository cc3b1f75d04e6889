SELECT symbol, window_start_ms,
       concat_ws(
           chr(10),
           '⚡ *Volatility Burst*',
           printf('*Symbol:* `%s`', symbol),
           printf('*Std Dev:* `%.4f` | *Ticks:* `%d`', std_dev, price_count),
           printf('*Mean Price:* `%.4f`', mean_price)
       ) AS alert_text,
       'suppressed' AS status
FROM {{volatility_burst_stream}}
