SELECT symbol, window_start_ms, std_dev, count(*) AS price_alerts,
       first(message_id ORDER BY received_at, message_id, rule_id) AS first_message_id,
       first(rule_id ORDER BY received_at, message_id, rule_id) AS first_rule_id
FROM {{volatility_burst_stream}} JOIN {{price_alert_stream}} USING (symbol)
WHERE epoch_us(received_at) >= window_start_ms * 1000
  AND epoch_us(received_at) < window_end_ms * 1000
GROUP BY ALL
