SELECT * FROM {{price_alert_stream}}
