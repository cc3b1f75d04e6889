WITH input_prices AS (SELECT symbol, price, received_at AS moment FROM {{ticks}})
SELECT symbol, epoch_ms(window_start) AS window_start_ms, epoch_ms(window_end) AS window_end_ms,
       price_count, round(std_dev, 6) AS std_dev,
       round(mean_price::DECIMAL(38, 9), 6)::DOUBLE AS mean_price
FROM {{fired_bursts}}
