WITH bands AS (
    SELECT symbol, bb_upper, bb_lower FROM {{indicator_history}} WHERE is_latest
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY bar_no DESC, exchange NULLS FIRST, asset_class
    ) = 1
), input_events AS MATERIALIZED (
    SELECT *, if(price > bb_upper, 'upper', 'lower') AS side,
           if(price > bb_upper, bb_upper, bb_lower) AS band,
           side || symbol AS chain, received_at AS moment, 300 AS cooldown_s
    FROM {{ticks}} JOIN bands USING (symbol)
    WHERE price > 0 AND greatest(price - bb_upper, bb_lower - price) > 1e-9 * price
)
SELECT message_id, symbol, received_at, side, price, band
FROM input_events JOIN {{firing_times}} USING (chain, moment)
QUALIFY message_id = min(message_id) OVER (PARTITION BY chain, moment)
