WITH trials AS (
    SELECT measure, unnest([0.25, 0.5, 1, 2])::DOUBLE AS threshold
    FROM (VALUES ('absolute'), ('percent')) AS measures (measure)
), scatters AS (
    SELECT symbol, window_start, unnest(['absolute', 'percent']) AS measure,
           unnest([std_dev, if(mean_price > 0, std_dev / mean_price * 100, NULL)]) AS scatter
    FROM {{sliding_price_stats}} WHERE price_count >= 5
), input_events AS MATERIALIZED (
    SELECT *, concat_ws('/', measure, threshold, symbol) AS chain, window_start AS moment,
           300 AS cooldown_s
    FROM scatters JOIN trials USING (measure)
    WHERE scatter >= threshold - 1e-9
)
SELECT measure, threshold, count(symbol) AS bursts, count(firing.moment) AS alerts,
       count(DISTINCT symbol) AS symbols
FROM trials
LEFT JOIN input_events USING (measure, threshold)
LEFT JOIN {{firing_times}} AS firing USING (chain, moment)
GROUP BY ALL
