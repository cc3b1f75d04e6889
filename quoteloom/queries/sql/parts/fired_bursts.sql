-- The bursts in the relation `input_prices` that pass a cooldown of five minutes.
WITH input_events AS MATERIALIZED (
    SELECT *, symbol AS chain, window_start AS moment, 300 AS cooldown_s
    FROM {{price_windows}}
    WHERE price_count >= 5 AND std_dev >= 0.5 - 1e-9
)
SELECT symbol, window_start, window_end, price_count, std_dev, mean_price
FROM input_events JOIN {{firing_times}} USING (chain, moment)
