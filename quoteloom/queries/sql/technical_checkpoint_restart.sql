-- Trimming never changes a checkpoint's greatest time, so it is done once, at the end.
WITH bars AS {{priced_bars}},
first_run AS (FROM bars WHERE written_at <= {{last_bar_day}} - INTERVAL 14 DAY),
second_run AS (
    FROM first_run UNION ALL
    FROM bars WHERE written_at <= {{last_bar_day}} - INTERVAL 7 DAY
                AND time > (SELECT coalesce(max(time), '-infinity') FROM first_run)
), third_run AS (
    FROM second_run UNION ALL
    FROM bars WHERE time > (SELECT coalesce(max(time), '-infinity') FROM second_run)
)
SELECT symbol, exchange, asset_class, time, open, high, low, close, volume
FROM third_run
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, asset_class ORDER BY time DESC) <= 200
