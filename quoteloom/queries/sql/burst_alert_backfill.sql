SELECT * FROM {{volatility_burst_stream}}
