WITH bars AS (
    SELECT DISTINCT symbol, exchange, asset_class, time, open, high, low, close, volume,
           if(isfinite(open), open, NULL) AS o, if(isfinite(high), high, NULL) AS h,
           if(isfinite(low), low, NULL) AS l, if(isfinite(close), close, NULL) AS c
    FROM bar_history
)
SELECT * EXCLUDE (o, h, l, c),
       CASE WHEN (h >= l) IS NOT TRUE THEN 'range'
            WHEN (h >= greatest(o, c)) IS NOT TRUE THEN 'high'
            WHEN (l <= least(o, c)) IS NOT TRUE THEN 'low'
            WHEN (isfinite(volume) AND volume >= 0) IS NOT TRUE THEN 'volume' END AS reason
FROM bars
WHERE reason IS NOT NULL
