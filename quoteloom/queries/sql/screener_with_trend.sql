SELECT symbol, exchange, pe_ratio, roe, de_ratio, time, close, sma50, sma200, rsi14,
       CASE WHEN sma200 IS NOT NULL
            THEN least(close - sma50, sma50 - sma200) > 1e-9 * abs(close) END AS uptrend
FROM {{weekly_screener}}
LEFT JOIN (FROM {{indicator_history}} WHERE is_latest AND asset_class = 'stock') USING (symbol)
