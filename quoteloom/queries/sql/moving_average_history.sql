SELECT symbol, exchange, asset_class, time, bar_no::INT AS bar_no, close,
       sma20, sma50, sma200, bb_mid, bb_upper, bb_lower
FROM {{indicator_history}}
