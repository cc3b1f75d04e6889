SELECT symbol, exchange, asset_class, time, close, gain, loss, rsi14 FROM {{indicator_history}}
