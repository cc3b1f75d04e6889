WITH input_prices AS (
    SELECT symbol, price, event_time AS moment FROM {{ticks}}
    WHERE abs(epoch_us(received_at) - epoch_us(event_time)) <= 600e6
)
SELECT * FROM {{fired_bursts}}
