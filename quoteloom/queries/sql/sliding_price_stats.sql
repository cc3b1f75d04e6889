WITH input_prices AS (SELECT symbol, price, received_at AS moment FROM {{ticks}})
SELECT * FROM {{price_windows}}
