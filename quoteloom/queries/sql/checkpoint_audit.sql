WITH bars AS (
    SELECT *, written_at <= {{last_bar_day}} - INTERVAL 7 DAY AS seen FROM {{priced_bars}}
), due AS (
    SELECT * FROM bars WHERE time <= (SELECT max(time) FROM bars WHERE seen)
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, asset_class ORDER BY time DESC) <= 200
)
SELECT symbol, exchange, asset_class,
       count(*) AS overlooked_bars, min(time) AS oldest_time, max(time) AS newest_time
FROM due
WHERE NOT seen
GROUP BY ALL
