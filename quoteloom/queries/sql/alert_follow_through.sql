WITH priced AS (SELECT * FROM {{ticks}} WHERE price > 0),
alerts AS (
    SELECT priced.*, rule_id FROM {{price_alert_stream}} JOIN priced USING (message_id)
)
SELECT alerts.message_id, rule_id, alerts.symbol, alerts.price AS alert_price,
       count(later.price) AS later_ticks,
       last(later.price ORDER BY later.received_at, later.message_id) AS last_price,
       max(later.price) AS high, min(later.price) AS low,
       (last_price - alert_price) / alert_price * 100 AS move_pct
FROM alerts LEFT JOIN priced AS later
  ON later.symbol = alerts.symbol AND later.received_at > alerts.received_at
 AND later.received_at <= alerts.received_at + INTERVAL 900 SECOND
GROUP BY 1, 2, 3, 4
