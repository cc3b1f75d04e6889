WITH market_days AS (
    SELECT asset_class, time, count(*) AS bars,
           count(*) FILTER (isfinite(open) AND open > 0 AND close > open) AS advancers,
           count(*) FILTER (isfinite(open) AND open > 0 AND close < open) AS decliners,
           count(*) FILTER (isfinite(open) AND open > 0 AND close = open) AS unchanged,
           count(sma200) AS with_sma200,
           count(*) FILTER (close - sma200 > 1e-9 * abs(close)) AS above_sma200
    FROM {{indicator_history}}
    GROUP BY ALL
)
SELECT asset_class, time, bars, advancers, decliners, unchanged,
       (sum(advancers - decliners) OVER (PARTITION BY asset_class ORDER BY time))::BIGINT
           AS advance_line,
       with_sma200, above_sma200
FROM market_days
